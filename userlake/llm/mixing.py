"""Mixing documents to target shares by iterative proportional fitting.

Token weights of the cells that the margins span (say source x language x topic)
are scaled to the target shares of one margin after the other until all hold.
Documents are then sampled with probabilities in proportion to their cell's
weight; where that asks for more than there is, they count several times. Only DataFrame functions are used; the weights are a table of cells, and
no document is shuffled to fit them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlake.settle import settle


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Shares of the values of ``margin`` in proportion to their tokens to the
    given power: 1 keeps the corpus as it is, 0 makes all values equal."""
    return cells.groupBy(F.col(f"cell.{margin}").alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], *, tolerance: float = 1e-6, passes: int = 50) -> DataFrame:
    """Fits a ``weight`` to each row of ``cells`` (a struct ``cell`` of the margins'
    values, and ``tokens``).

    ``targets`` has a table of ``value`` and ``share`` for each margin. Shares are
    taken relative to those of the values that occur. A value without a target, or
    with one that isn't positive, gets weight 0. Null is a value like others. The
    weight is 1 where a cell's tokens need no change. Fitting ends when a pass moves
    no weight by more than ``tolerance`` of it, or after ``passes`` where targets
    contradict each other: then the last margin holds."""
    for margin, wanted in targets.items():
        share = wanted.where("share > 0").select(F.struct(F.col("value").alias("v")).alias("key"), F.col("share").alias(f"share_{margin}"))
        cells = cells.withColumn("key", F.struct(F.col(f"cell.{margin}").alias("v"))).join(share, "key", "left").drop("key")
    known = [F.col(f"share_{m}").isNotNull() for m in targets]
    keep = F.lit(True)
    for k in known:
        keep = keep & k
    fitted = settle(cells.withColumn("weight", F.when(keep & (F.col("tokens") > 0), 1.0).otherwise(0.0)), "cells")
    for _ in range(passes):
        step = fitted.withColumn("before", F.col("weight"))
        for margin in targets:
            own = Window.partitionBy(f"cell.{margin}")
            mass = F.col("weight") * F.col("tokens")
            step = step.withColumn("mass", F.sum(mass).over(own)).withColumn(
                "weight", F.when(F.col("mass") > 0, F.col("weight") * F.col(f"share_{margin}") / F.col("mass")).otherwise(0.0)
            )
        totals = step.agg(
            F.sum(F.col("weight") * F.col("tokens")).alias("to"), F.sum(F.when(F.col("weight") > 0, F.col("tokens"))).alias("of")
        )
        step = step.crossJoin(F.broadcast(totals)).withColumn("weight", F.coalesce(F.col("weight") * F.col("of") / F.col("to"), F.lit(0.0)))
        fitted = settle(step.withColumn("moved", F.abs(F.try_divide("weight", "before") - 1)).drop("before", "mass", "to", "of"), "cells")
        if (fitted.agg(F.max("moved")).first()[0] or 0) <= tolerance:
            break
        fitted = fitted.drop("moved")
    return fitted.select("cell", "tokens", "weight")


def mix_documents(
    docs: DataFrame, margins: Mapping[str, Column], targets: Mapping[str, DataFrame] | None = None, *,
    power: float = 0.8, size: float | None = None, seed: int = 0,
) -> DataFrame:
    """``docs`` with the columns ``tokens`` (words of ``text``), ``weight``,
    ``probability``, ``sampled`` and ``repeats``; columns of these names are replaced.

    ``margins`` names the columns to balance. Margins without a table in ``targets``
    get ``tempered_targets`` with ``power``.

    ``size`` is the number of tokens of the mixture, relative to those of ``docs``. Cells
    that are too small for their part of it are sampled whole, and ``repeats`` says how
    often each of their documents counts (1 elsewhere). Sampled documents that count so
    often meet size and targets in expectation, and a rare cell changes little for the
    others. Without ``size``, nothing is repeated: the cell with the largest weight is
    sampled whole and the others in proportion, so one rare value can make the sample
    small. The choice depends on ``doc_id``, ``text`` and ``seed``
    alone, so a rerun repeats it. Null and empty texts have no tokens; they take
    their cell's probability, or 0 in a cell without any token."""
    docs = docs.drop("tokens", "weight", "probability", "sampled", "repeats", "cell")
    marked = docs.withColumn("cell", F.struct(*[c.alias(name) for name, c in margins.items()])).withColumn(
        "tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    )
    cells = settle(marked.groupBy("cell").agg(F.sum("tokens").alias("tokens")), "cells")
    wanted = {m: (targets or {}).get(m) for m in margins}
    wanted = {m: t if t is not None else tempered_targets(cells, m, power) for m, t in wanted.items()}
    weights = rake(cells, wanted)
    if size is None:
        once = F.max("weight")
    else:
        once = F.try_divide(F.sum(F.col("weight") * F.col("tokens")), F.sum("tokens") * F.lit(float(size)))
    expected = F.col("weight") / (weights.agg(once).first()[0] or 1.0)
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (
        marked.join(settle(weights.select("cell", "weight"), "weights"), "cell", "left")
        .withColumn("probability", F.least(expected, F.lit(1.0)))
        .withColumn("sampled", chance < F.col("probability"))
        .withColumn("repeats", F.greatest(expected, F.lit(1.0)))
        .drop("cell")
    )


def text_form(text: Column) -> Column:
    """A coarse topic for corpora without one: ``note``, ``article`` or ``long read``
    by length; null counts as empty."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n < 1000, "note").when(n < 5000, "article").otherwise("long read")
