"""Figures for every choice of filters, against a plain loop."""

import datetime as dt
import itertools
import random

from conftest import assert_same_rows
from userlake import operators as ops
from userlake.schemas import USER_RECORDS


def test_figures_equal_a_loop_and_ids_are_sent_once(spark, capsys):
    rng = random.Random(6)
    rows = [
        (rng.choice([None, *range(20)]), "n", "e", rng.choice(["Natal/RN", "Recife", None]), rng.choice([None, float("nan"), 2000.0, 5000.0]),
         rng.choice(["2024-01-05", "2024-02", "?"]), 1, dt.datetime(2024, 3, 1))
        for _ in range(300)
    ]
    groups = {}
    for id, _, _, city, pay, time, *_ in rows:
        pay = None if pay != pay else pay
        band = {2000.0: "Baixo", 5000.0: "Médio"}.get(pay, "Muito Alto")
        state = "(nulo)" if city is None else city[6:] if "/" in city else ""
        for key in itertools.product(*[(v, "todos") for v in ("(nulo)" if time == "?" else time[:7], state, band)]):
            groups.setdefault(key, []).append((id, pay))
    want = []
    for key, found in groups.items():
        paid = [p for _, p in found if p is not None]
        figures = (sum(paid) / len(paid), max(paid), min(paid)) if paid else (None, None, None)
        want.append((*key, len(found), len({i for i, _ in found} - {None}), *figures))
    got = ops.dashboard_filter_figures(spark.createDataFrame(rows, USER_RECORDS))
    got.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("hashpartitioning(id#") == 1
    assert_same_rows(got.collect(), want)
