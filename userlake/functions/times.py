"""Registration-time parsing and calendar fields.

Registration times arrive as text that is meant to be ISO 8601. The accepted
grammar is deliberately narrow, and every result is independent of the
session time zone:

* a date: ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``;
* after a full date, optionally ``T`` or a space and ``HH:mm``, ``HH:mm:ss``
  or ``HH:mm:ss`` with one to six fraction digits;
* after a time, optionally ``Z`` or an offset ``+HH:mm`` / ``-HH:mm``;
* surrounding white space is ignored.

Missing parts mean month 1, day 1 and midnight; text without an offset is UTC.
Anything else, impossible dates such as ``2023-02-29`` included, is NULL.

Spark's own string-to-timestamp cast accepts more than this (one-digit
months, time-only text, zone names, seven fraction digits) and reads
zone-less text in the session zone, so the text is first checked against the
grammar and then rewritten into one canonical form with an explicit offset.
The rewrite and the cast are built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted registration-time grammar, described in the module docstring.
TIME_TEXT_PATTERN = (
    r"^\s*\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?"
    r"(Z|[+-]\d{2}:\d{2})?)?)?)?\s*$"
)
# The white space a surrounding \s in the grammar allows, trimmed without a regex.
_EDGE_SPACE = " \t\n\r\f\u000b"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(d: _dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_EDGE_SPACE))


# Completes a date or time cut short: the text's own characters, then the rest
# of this template from the same position.
_TEMPLATE = "0000-01-01T00:00:00"


def canonical_time_text(text: Column | str) -> Column:
    """Rewrites accepted text as ``yyyy-MM-ddTHH:mm:ss[.f]<offset>``; NULL
    when the text is NULL or outside the grammar.

    Only the grammar check is a regular expression. Once the text fits the
    grammar its parts sit at fixed positions: an offset ends in ``Z`` or has
    its sign six characters from the end, and whatever precedes it is a
    prefix of ``yyyy-MM-ddTHH:mm:ss[.f]``, completed from a template (so
    ``HH:mm`` gets the ``:00`` seconds that Spark's cast needs before an
    offset). A missing offset becomes ``Z``.

    The expression has no top-level branch: validity is applied by appending
    NULL, so Spark evaluates the trimmed text once per row as a common
    subexpression and the generated code stays small.
    """
    text = _col(text)
    s = _trimmed(text)
    n = F.length(s)
    zone_len = (
        F.when(n <= 10, F.lit(0))
        .when(F.substring(s, -1, 1) == "Z", F.lit(1))
        .when(F.substring(s, -6, 1).isin("+", "-"), F.lit(6))
        .otherwise(F.lit(0))
    )
    m = n - zone_len
    body = s.substr(F.lit(1), m)
    fill = F.lit(_TEMPLATE).substr(m + 1, F.lit(len(_TEMPLATE)))
    zone = F.when(zone_len == 0, F.lit("Z")).otherwise(s.substr(m + 1, zone_len))
    valid = F.when(text.rlike(TIME_TEXT_PATTERN), F.lit(""))
    return F.concat(body, fill, zone, valid)


def parse_registration_time(text: Column | str, *, strict: bool = False) -> Column:
    """Parses registration-time text to a ``timestamp`` (an instant).

    Unreadable text gives NULL. With ``strict=True`` a present but unreadable
    text fails the query instead, naming the offending value.
    """
    text = _col(text)
    parsed = canonical_time_text(text).try_cast("timestamp")
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable registration time: "), text)),
    ).otherwise(parsed)


def is_malformed_time(text: Column | str) -> Column:
    """True when the text is present but does not parse."""
    text = _col(text)
    return text.isNotNull() & parse_registration_time(text).isNull()


def _whole_days(micros: Column) -> Column:
    """``micros`` in whole days, rounded down, in integers throughout."""
    day = F.lit(_MICROS_PER_DAY)
    return F.call_function("div", micros - F.pmod(micros, day), day)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = _whole_days(F.unix_micros(_col(ts))).cast("int")
    return F.date_from_unix_date(days)


def registration_date_parts(ts: Column | str) -> Column:
    """Struct ``(ano, mes, dia)`` of UTC year, month (1-12) and day of month."""
    d = utc_date(ts)
    return F.struct(
        F.year(d).alias("ano"), F.month(d).alias("mes"), F.dayofmonth(d).alias("dia")
    )


def tenure_days(ts: Column | str, as_of: _dt.date | str | None = None) -> Column:
    """Calendar days from the UTC registration date to ``as_of`` (today when
    None). Counts midnights crossed; negative for dates after ``as_of``."""
    ref = F.current_date() if as_of is None else _date_lit(as_of)
    return F.datediff(ref, utc_date(ts))


def registration_month(text: Column | str) -> Column:
    """``yyyy-MM`` as written in the text's own date part (any offset ignored);
    a bare year gives month 01. NULL when the text does not parse."""
    canonical = canonical_time_text(text)
    return F.when(canonical.try_cast("timestamp").isNotNull(), F.substring(canonical, 1, 7))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """``floor((end - start) / 1 day)`` for two instants, as a bigint."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return _whole_days(diff)


def iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when not exactly that form or not a
    real day."""
    text = _col(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
