"""User versions, clean city statistics, matched feeds and payload drift on invented rows."""

import datetime as dt
import math

from userlake import operators as ops
from userlake.operators.masking import FIRST_NAMES, LAST_NAMES
from userlake.schemas import DAILY_USERS, EXPORT_RUNS, USER_RECORDS

day = lambda d, h=12: dt.datetime(2024, 3, d, h)


def record(id, email="a@x.com", cidade="Natal", salario=1.0, batch=1, at=day(1), nome="Ana"):
    return (id, nome, email, cidade, salario, "2024-01-01", batch, at)


def test_history_keeps_each_change_and_each_return(spark):
    nan = math.nan
    rows = [
        record(1, salario=nan), record(1, salario=nan), record(1, "A@X.com", salario=nan, at=day(2), batch=2),
        record(1, salario=5.0, at=day(3), batch=3), record(1, salario=9.0, at=day(3), batch=2),
        record(1, salario=nan, at=day(4), batch=4), record(None), record(2, None, None, None),
    ]
    got = sorted(ops.user_history(spark.createDataFrame(rows[::-1], USER_RECORDS)).collect(), key=lambda r: (r.id, r.valid_from))
    assert [(r.id, str(r.salario), r.valid_from, r.valid_to) for r in got] == [
        (1, "nan", day(1), day(3)), (1, "5.0", day(3), day(4)), (1, "nan", day(4), None), (2, "None", day(1), None),
    ]


def test_spellings_of_a_city_count_as_one(spark):
    texts = ["São Paulo/SP", "São Paulo/SP", " SAO PAULO - sp", "São Paulo/SP", "São Paulo", "Bấc", "bac", None]
    rows = [record(i or None, cidade=c, salario=math.nan if i == 1 else float(i)) for i, c in enumerate(texts)]
    got = {tuple(r) for r in ops.city_clean_stats(spark.createDataFrame(rows, USER_RECORDS)).collect()}
    assert got == {("São Paulo/SP", 3, 5 / 3, 3), ("São Paulo", 1, 4.0, 1), ("Bấc", 2, 5.5, 2)}


def test_feeds_are_matched_by_address(spark):
    records = [record(1, " A@x.com\t"), record(1, at=day(5)), record(2), record(None), record(3, "  "), record(4, None), record(5, "b c@x.com")]
    run = lambda i, state: (i, "task", dt.date(2024, 3, 2), i, state, day(3, i), day(4), 1, "users/2024-03-03/users.csv")
    user = lambda i, email: (i, dt.date(2024, 3, 9), "Ana", email, 30, "F", "Natal", "2024-01-01")
    got = ops.feed_reconciliation(
        spark.createDataFrame(records, USER_RECORDS),
        spark.createDataFrame([user(1, "old@x.com"), user(2, "a@X.com"), user(2, "new@x.com"), user(3, "failed@x.com")], DAILY_USERS),
        spark.createDataFrame([run(1, "success"), run(2, "success"), run(3, "failed")], EXPORT_RUNS),
    )
    d = lambda n: dt.date(2024, 3, n)
    assert {tuple(r) for r in got.collect()} == {
        ("a@x.com", 2, 4, 1, d(1), d(9)), ("b c@x.com", 1, 1, 0, d(1), d(1)), ("new@x.com", 0, 0, 1, d(9), d(9)),
    }


def test_accounts_are_linked_over_several_steps(spark):
    pairs = [(5, "a"), (4, "A"), (4, "b"), (9, "b"), (9, "c"), (2, "c"), (2, "c"), (7, " a"), (8, " "), (6, " "), (None, "a"), (1, None)]
    rows = [record(i, e) for i, e in pairs + [(i, "hot") for i in range(100, 200)]]
    got = {tuple(r) for r in ops.linked_accounts(spark.createDataFrame(rows, USER_RECORDS)).collect()}
    assert got == {(i, 2, 4) for i in (2, 4, 5, 9)} | {(i, 100, 100) for i in range(100, 200)}
    assert ops.linked_accounts(spark.createDataFrame(rows[:1], USER_RECORDS)).isEmpty()


def test_masked_rows_keep_identities_but_no_names(spark):
    people = [f"{f} {l}" for f in FIRST_NAMES for l in LAST_NAMES]
    rows = [record(i - 50, f"P{i % 90}@x.com", nome=p.upper() if i % 2 else p) for i, p in enumerate(people)]
    rows += [record(2**63 - 1, "p1@X.com"), record(-(2**63), ""), record(None, None, nome=None)]
    df = spark.createDataFrame(rows, USER_RECORDS)
    got = ops.mask_registrations(df, "made-up secret").collect()
    assert [r[3:] for r in got] == [tuple(r)[3:] for r in df.collect()]
    assert len({r.id for r in got}) == len(rows) and not {r.id for r in got[:-1]} & {r[0] for r in rows}
    assert len({r.email for r in got}) == len({r[2] and r[2].lower() for r in rows})
    assert all(r.nome.lower() != old[1].lower() for r, old in zip(got[:-1], rows))
    assert got[1].email == got[91].email == got[len(people)].email != got[2].email
    assert tuple(got[-1])[:3] == (None, None, None)
    again = ops.mask_registrations(df.repartition(3), "made-up secret").collect()
    assert {r[:3] for r in again} == {r[:3] for r in got}
    assert not {r.id for r in ops.mask_registrations(df, "another").collect()[:-1]} & {r.id for r in got}
