"""Matches without equal keys: by time, and by names with a typing slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.functions import utc_date
from userlake.functions.text import address_key, city_identity, person_key
from userlake.operators.exports import daily_export_latest
from userlake.operators.history import current_users, user_history
from userlake.settle import settle

#: Spans of 1, 2, 4, ... days; the widest ones together reach past the year 2300.
_SPANS = 17
#: Addresses with more registration records have their versions looked up by spans.
_FEW_RECORDS = 64
#: Names that share half their text are compared directly, up to so many.
_FEW_NAMES = 16


def _covering_spans(first: Column, end: Column) -> Column:
    """The least spans of aligned days that make up the days from ``first`` to before
    ``end``, two of each width at most, as an array of ``width`` and ``span``."""

    spans = []
    for k in range(_SPANS + 1):
        start, stop = F.ceil(first / (1 << k)).cast("int"), F.floor(end / (1 << k)).cast("int")
        for odd, span in ((start, start), (stop, stop - 1)):
            spans.append(F.when((start < stop) & (odd % 2 == 1), F.struct(F.lit(k).alias("width"), span.alias("span"))))
    return F.array_compact(F.array(*spans))


def _valid(asked: DataFrame, versions: DataFrame, on: list[str]) -> DataFrame:
    """The versions with equal keys that were valid when asked for."""
    return asked.join(versions, on).where(
        (F.col("state.valid_from") <= F.col("started_at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("started_at")))
    )


def _valid_by_spans(asked: DataFrame, versions: DataFrame) -> DataFrame:
    """As :func:`_valid`, for addresses with any number of versions.

    The whole days that a version covers, between the first and the last try of its address,
    are cut into a few aligned spans, and each span keeps only its best version. So do
    equal stretches of days before they are cut. A try looks up the spans around its day by
    equality. Only versions that begin or end on that very day are compared by time. So an
    address that many users share is reduced in every task."""
    day = lambda time: F.unix_date(utc_date(time))
    asked = asked.withColumn("day", day("started_at"))
    tries = asked.groupBy("address").agg(F.min("day").alias("first_try"), F.max("day").alias("last_try"))
    versions = versions.join(tries, "address").withColumns({"first": day("state.valid_from"), "last": day("valid_to")})
    stretches = (
        versions.select(
            "address", "state", F.greatest(F.col("first") + 1, "first_try").alias("start"),
            F.least("last", F.col("last_try") + 1).alias("stop"),
        )
        .where("start < stop")
        .groupBy("address", "start", "stop")
        .agg(F.max("state").alias("state"))
    )
    spans = F.inline(_covering_spans(F.col("start"), F.col("stop")))
    by_span = stretches.select("address", "state", spans).groupBy("address", "width", "span").agg(F.max("state").alias("state"))
    around = F.inline(F.array(*[F.struct(F.lit(k).alias("width"), F.shiftright("day", k).alias("span")) for k in range(_SPANS + 1)]))
    whole_days = asked.select("address", "started_at", around).join(by_span, ["address", "width", "span"])
    edges = versions.withColumn("day", F.explode(F.array_distinct(F.array_compact(F.array("first", "last")))))
    found = [df.select("address", "started_at", "state") for df in (whole_days, _valid(asked, edges, ["address", "day"]))]
    return found[0].unionByName(found[1])


def exported_user_states(records: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """Each kept exported row with the registration known for its address when its try
    started: of the versions valid then, the one that began last, then the largest id.

    Most addresses have a few versions, which are compared with the tries by time. For an
    address with many records this would be all versions times all exports; those few
    addresses are looked up by spans of days instead."""
    kept = daily_export_latest(users, runs).select("dag_id", "run_date", "run_id", "email")
    kept = kept.join(runs.select("run_id", "started_at"), "run_id").withColumn("address", address_key("email"))
    asked = kept.where("address IS NOT NULL").select("address", "started_at").distinct()
    state = F.struct("valid_from", "id", "cidade", "salario", "data_cadastro").alias("state")
    versions = user_history(records).select(address_key("email").alias("address"), "valid_to", state).where("address IS NOT NULL")
    per_address = records.groupBy(address_key("email").alias("address")).agg(F.count(F.lit(1)).alias("records"))
    shared = settle(per_address.where((F.col("records") > _FEW_RECORDS) & F.col("address").isNotNull()).select("address"), "shared-addresses")
    if shared.isEmpty():
        known = _valid(asked, versions, ["address"])
    else:
        alone, together = [[df.join(shared, "address", how) for df in (asked, versions)] for how in ("left_anti", "left_semi")]
        known = _valid(*alone, ["address"]).select("address", "started_at", "state").unionByName(_valid_by_spans(*together))
    best = known.groupBy("address", "started_at").agg(F.max("state").alias("state"))
    return kept.join(best, ["address", "started_at"], "left").select(
        "dag_id", "run_date", "run_id", "email", "started_at", *[f"state.{c}" for c in ("id", "cidade", "salario", "data_cadastro", "valid_from")]
    )


def _one_slip(a: Column, b: Column) -> Column:
    """Whether two different texts are equal after inserting, deleting or replacing one
    character or swapping two neighbours."""
    letters = F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b"))
    differ = F.filter(letters, lambda c: ~c["a"].eqNullSafe(c["b"]))
    place = F.filter(F.transform(letters, lambda c, i: F.when(~c["a"].eqNullSafe(c["b"]), i)), lambda i: i.isNotNull())
    swapped = (F.size(differ) == 2) & (F.get(place, F.lit(1)) == F.get(place, F.lit(0)) + 1)
    one, two = F.get(differ, F.lit(0)), F.get(differ, F.lit(1))
    swapped &= (one["a"] == two["b"]) & (one["b"] == two["a"])
    edits = F.levenshtein(a, b, 2)
    return F.when(edits == 1, True).when((edits == 2) & (F.length(a) == F.length(b)), F.coalesce(swapped, F.lit(False))).otherwise(False)


def _place(*text: Column) -> Column:
    return F.xxhash64("city", "day", *text)


def name_halves(name: Column) -> Column:
    """Keys of a name in its city and day, four at most. Two names with one slip between them
    share one: what is equal before and after the slip is all but two characters, so
    either part has half of the rest. A partner may have a character less."""
    length = F.length(name)
    keys = []
    for shorter in (length, length - 1):
        half = F.greatest(F.floor((shorter - 1) / 2), F.lit(0)).cast("int")
        keys += [_place(shorter, F.lit(0), F.substring(name, F.lit(1), half)), _place(shorter, F.lit(1), F.substring(name, length - half + 1, half))]
    return F.array_distinct(F.array(*keys))


def _one_less(name: Column) -> Column:
    """Keys of a name and of all texts with one character less."""
    length = F.length(name)
    shorter = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: _place(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length))),
    )
    return F.array_distinct(F.concat(F.array(_place(name)), shorter))


def _meeting(names: DataFrame, keys: Column) -> DataFrame:
    """``number``, ``name`` and ``key`` of the names that share a key with others, and how many do."""
    by_key = names.select("number", "name", F.explode(keys).alias("key"))
    shared = settle(by_key.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-names")
    return settle(by_key.join(shared, "key"), "similar-names")


def repeat_signups(records: DataFrame) -> DataFrame:
    """Users who probably registered twice: ``id``, the number of its ``twins`` and the least
    of them, ``first_twin``. Twins are of one city and day, and their names differ by a
    typing slip at most.

    Each distinct name of a city and day is looked up by its halves, and compared with
    those it meets. Where many names share a half, these are looked up once more, by
    themselves and by all texts with one character less: two names with a slip between them
    are equal, or become so when one character is left out of either or both. How many names
    share such a text depends on the alphabet, not on the number of users; those of one
    name are counted before, and never paired."""
    current = (
        current_users(records)
        .where("cidade IS NOT NULL AND data_cadastro IS NOT NULL")
        .select("id", city_identity("cidade").alias("city"), utc_date("data_cadastro").alias("day"), person_key("nome").alias("name"))
        .where("name <> ''")
    )
    current = settle(current, "current-users")
    same = ["city", "day", "name"]
    names = current.groupBy(*same).agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("least"))
    names = settle(names.withColumn("number", F.monotonically_increasing_id()), "names")
    second = current.join(names.where("ids > 1").select(*same, "least"), same).where("id > least").groupBy(*same).agg(F.min("id").alias("second"))
    halves = _meeting(names, name_halves(F.col("name")))
    crowded = names.join(halves.where(F.col("n") > _FEW_NAMES).select("number").distinct(), "number", "left_semi")
    met = halves.where(F.col("n") <= _FEW_NAMES).unionByName(_meeting(crowded, _one_less(F.col("name"))))
    others = met.select("key", F.col("number").alias("other"), F.col("name").alias("near"))
    alike = met.join(others, "key").where((F.col("number") < F.col("other")) & _one_slip(F.col("name"), F.col("near")))
    other = names.select(F.col("number").alias("other"), *[F.col(c).alias(f"near_{c}") for c in ("city", "day", "ids", "least")])
    alike = settle(alike.select("number", "other").distinct(), "alike-texts")
    pairs = alike.join(names, "number").join(other, "other")
    pairs = settle(pairs.where("city = near_city AND day = near_day").select("number", "other", "ids", "least", "near_ids", "near_least"), "alike-names")
    both = pairs.select("number", "near_ids", "near_least").union(pairs.select("other", "ids", "least"))
    near = settle(both.groupBy("number").agg(F.sum("near_ids").alias("near_ids"), F.min("near_least").alias("near_least")), "near-names")
    twins = names.join(near, "number", "left").where("ids > 1 OR near_ids > 0").join(second, same, "left")
    twins = settle(twins, "twins")
    own = F.when(F.col("id") == F.col("least"), F.col("second")).otherwise(F.col("least"))
    return current.join(twins, same).select(
        "id", (F.col("ids") - 1 + F.coalesce("near_ids", F.lit(0))).alias("twins"), F.least(own, "near_least").alias("first_twin")
    )
