"""Exports with the state of users at the time, and repeated sign-ups, against plain loops."""

import datetime as dt
import random
import unicodedata

from conftest import assert_same_rows
from pyspark.sql import functions as F
from userlake import operators as ops
from userlake.operators.matching import name_halves
from userlake.schemas import DAILY_USERS, EXPORT_RUNS, USER_RECORDS

START = dt.datetime(2024, 3, 1)


def test_exports_get_the_version_valid_when_their_try_started(spark):
    rng = random.Random(3)
    at = lambda hours: START + dt.timedelta(hours=hours)
    emails = ["a@x.com", " A@X.com ", "b@x.com", None, "  "]
    # Invented records: many users share an address and change often, some on the same day.
    records = [
        (rng.randrange(12), "n", rng.choice(emails[:3]), f"c{rng.randrange(3)}", float(rng.randrange(4)), "2024-01-01", b, at(rng.randrange(0, 900, 5)))
        for b in range(160)
    ]
    runs = [(i, "task", dt.date(2024, 3, 1) + dt.timedelta(i), 1, "success", at(i * 23 + i % 3), None, 1, "p") for i in range(40)]
    users = [(i, dt.date(2024, 3, 2), "n", rng.choice([*emails, "none@x.com"]) or "", 30, "F", "l", "2024-01-01") for i in range(40) for _ in range(4)]
    df = spark.createDataFrame(records, USER_RECORDS)
    key = lambda e: (e or "").strip().lower()
    versions = ops.user_history(df).collect()
    want = []
    for run_id, _, _, email, *_ in users:
        t = runs[run_id][5]
        fits = [v for v in versions if key(email) and key(v.email) == key(email) and v.valid_from <= t and (v.valid_to is None or v.valid_to > t)]
        v = max(fits, key=lambda v: (v.valid_from, v.id), default=None)
        want.append(("task", runs[run_id][2], run_id, email, t, *((v.id, v.cidade, v.salario, v.data_cadastro, v.valid_from) if v else [None] * 5)))
    got = ops.exported_user_states(df, spark.createDataFrame(users, DAILY_USERS), spark.createDataFrame(runs, EXPORT_RUNS)).collect()
    assert sum(w[5] is not None for w in want) > 60
    assert_same_rows(got, want)


def test_unshared_addresses_are_not_cut_into_spans(spark, capsys):
    records = spark.createDataFrame([(i, "n", f"p{i}@x.com", "c", 1.0, "2024-01-01", 1, START) for i in range(90)], USER_RECORDS)
    runs = spark.createDataFrame([(1, "task", dt.date(2024, 3, 1), 1, "success", START, None, 1, "p")], EXPORT_RUNS)
    users = spark.createDataFrame([(1, dt.date(2024, 3, 2), "n", "P7@x.com", 30, "F", "l", "2024-01-01")], DAILY_USERS)
    got = ops.exported_user_states(records, users, runs)
    assert [r.id for r in got.collect()] == [7]
    got.explain()
    assert "Generate" not in capsys.readouterr().out


def alike(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        d = [i for i in range(len(a)) if a[i] != b[i]]
        return len(d) == 1 or len(d) == 2 and d[1] == d[0] + 1 and a[d[0]] == b[d[1]] and a[d[1]] == b[d[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_names_with_a_slip_share_one_of_four_halves(spark):
    rng = random.Random(4)
    names = list({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(400)}) + ["maria da conceição souza"]
    df = spark.createDataFrame([("c", 1, n) for n in names], "city string, day int, name string")
    keys = {r.name: set(r["keys"]) for r in df.select("name", name_halves(F.col("name")).alias("keys")).collect()}
    assert max(map(len, keys.values())) == 4
    pairs = [(a, b) for a in names for b in names if a < b and alike(a, b)]
    assert len(pairs) > 500 and all(keys[a] & keys[b] for a, b in pairs)


def test_repeat_signups_equal_all_pairs(spark):
    rng = random.Random(8)
    names = ["".join(rng.choice("abé ") for _ in range(rng.randrange(0, 6))) for _ in range(150)]
    names += ["João  Silva", unicodedata.normalize("NFD", "joão silva"), "JOAO SILVA ", "Joao Slíva", "Joa Silva", "a𝄞b", "ab𝄞", "b𝄞a", None, "\t"]
    # Invented sign-ups on two days in one city, spelled in two ways, and some without a city.
    rows = [(i, n, "e", ["Natal/RN", " NATAL - rn", None][(i % 7 == 0) + (i % 11 == 0)], 1.0, f"2024-01-0{1 + i % 2}T08:00:00", 1, START) for i, n in enumerate(names)]
    clean = lambda n: " ".join("".join(c for c in unicodedata.normalize("NFD", (n or "").lower()) if unicodedata.category(c) != "Mn").split())
    people = [(i, clean(n), t[:10]) for i, n, _, c, _, t, _, _ in rows if c and clean(n)]
    want = []
    for i, n, d in people:
        twins = [j for j, m, e in people if j != i and d == e and alike(n, m)]
        if twins:
            want.append((i, len(twins), min(twins)))
    got = ops.repeat_signups(spark.createDataFrame(rows, USER_RECORDS)).collect()
    assert len(want) > 100
    assert sorted(map(tuple, got)) == want
