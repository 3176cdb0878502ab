"""The registration-time parse against a brute-force Python reading of the
grammar, on generated texts (valid ones and near misses)."""

import datetime as dt
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from userlake.functions import parse_registration_time, registration_month

GRAMMAR = re.compile(
    r"([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?"
)
EDGE = " \t\n\r\f\v"


def brute_force(text):
    """(UTC instant, 'yyyy-MM' as written) or (None, None)."""
    if text is None:
        return None, None
    s = text.strip(EDGE)
    m = GRAMMAR.fullmatch(s)
    if not m:
        return None, None
    y, mo, d, h, mi, sec, frac, zone = m.groups()
    try:
        t = dt.datetime(
            int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(sec or 0),
            int((frac or "0").ljust(6, "0")), tzinfo=dt.timezone.utc,
        )
    except ValueError:
        return None, None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t, f"{y}-{mo or '01'}"


two = st.integers(0, 99).map(lambda v: f"{v:02d}")
offset = st.builds(
    lambda sign, h, m: f"{sign}{h:02d}:{m:02d}", st.sampled_from("+-"), st.integers(0, 14), st.sampled_from([0, 30, 45])
)
texts = st.builds(
    lambda lead, year, month, day, sep, hh, mm, ss, frac, zone, trail, cut: (
        lead + (year + month + day + sep + hh + mm + ss + frac + zone)[:cut] + trail
    ),
    st.sampled_from(["", " ", "  ", "\t"]),
    st.integers(1900, 2100).map(str),
    st.sampled_from(["", "-"]).flatmap(lambda dash: two.map(lambda v: dash + v)),
    st.sampled_from(["", "-"]).flatmap(lambda dash: two.map(lambda v: dash + v)),
    st.sampled_from(["T", " ", "", "t", "_"]),
    st.integers(0, 25).map(lambda v: f"{v:02d}"),
    st.sampled_from([":"]).flatmap(lambda c: st.integers(0, 61).map(lambda v: f"{c}{v:02d}")),
    st.sampled_from(["", ":00", ":59", ":60", ":5"]),
    st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
    st.one_of(st.just(""), st.just("Z"), offset, st.just("+0300"), st.just("UTC")),
    st.sampled_from(["", " ", "\n"]),
    st.integers(4, 40),
) | st.text(alphabet="0123456789-:T Z+.", max_size=30).filter(lambda t: not t.strip().startswith("000"))


# Python has no year 0, and an offset may leave its year 1.
@settings(max_examples=6, derandomize=True, phases=[Phase.explicit, Phase.generate], deadline=None, suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow])
@given(st.lists(texts, min_size=150, max_size=150))
def test_parse_matches_brute_force(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    rows = df.select(
        F.unix_micros(parse_registration_time("t")).alias("us"), registration_month("t").alias("m")
    ).collect()
    for text, row in zip(batch, rows):
        want_t, want_m = brute_force(text)
        want_us = None if want_t is None else round(want_t.timestamp() * 1_000_000)
        assert (row.us, row.m) == (want_us, want_m), repr(text)
