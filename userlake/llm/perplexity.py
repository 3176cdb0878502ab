"""Text quality by the perplexity of an interpolated modified Kneser-Ney model.

The model predicts each word from the one before it. Counts and model are tables,
sharded by word and pair, and grow with the trusted text; no task holds them whole.

A pair that was seen has probability ``p(w|v) = (n - d) / total(v) + rest(v) * p(w)``, any
other ``rest(v) * p(w)``. So the logarithm of a text's probability is a sum with one term for
each word, ``log p(w)`` and ``log rest(w)``, and one for each pair that was seen,
``log(p(w|v) / (rest(v) * p(w)))``.

A bounded number of the most frequent terms goes to every task and is summed where the
text is read: they are most of what a text has, and hot keys of a join. The other terms are
joined by their key. A bit map of fixed size tells which words and pairs can have one, so that
those the model doesn't know aren't shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.settle import settle
from userlake.llm.words import hash_words, slices

#: Stand for the edges of a text among the hashes of its words.
START, END = 1, 2
#: Most terms that every task holds, and bits of the map of all others.
COMMON_TERMS = 1 << 20
MAP_BITS = 1 << 27
_PAIRS_HELD = 1 << 20


def _lines(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts in a row, those of each between ``START`` and
    ``END``, and where each text begins."""
    words = hash_words(texts)
    edges = np.tile(np.array([START, END], np.uint64), len(texts))
    line = np.insert(words.hashes, np.repeat(words.ends, 2)[1:-1], edges)
    return line.view(np.int64), words.ends[:-1] + 2 * np.arange(len(texts))


def _pair_keys(line: np.ndarray) -> np.ndarray:
    """A key for each word with the next one."""
    before = line[:-1].view(np.uint64)
    return (before << np.uint64(1) | before >> np.uint64(63)).view(np.int64) ^ line[1:]


def _pair_key() -> Column:
    """``_pair_keys`` for the columns ``before`` and ``after``."""
    return F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63)).bitwiseXOR(F.col("after"))


def _discount(counts: DataFrame) -> Column:
    """What to take off a count ``n``: one discount each for 1, 2 and more."""
    found = {r["n"]: r["times"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("times")).collect()}
    times = [max(1, found.get(k, 0)) for k in (1, 2, 3, 4)]
    y = times[0] / (times[0] + 2 * times[1])
    one, two, more = (min(k - 0.1, max(0.1, k - (k + 1) * y * times[k] / times[k - 1])) for k in (1, 2, 3))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of neighbouring words, added up over about a million at a time."""

    def add_up(held: list[np.ndarray]) -> pd.DataFrame:
        pairs = pd.DataFrame(np.concatenate(held), columns=["before", "after"])
        return pairs.groupby(["before", "after"], sort=False).size().reset_index(name="n")

    held: list[np.ndarray] = []
    for batch in batches:
        texts = batch["text"].tolist()
        for first, last in slices(texts):
            line = _lines(texts[first:last])[0]
            inside = (line[:-1] != END) & ((line[:-1] != START) | (line[1:] != END))
            held.append(np.stack([line[:-1][inside], line[1:][inside]], axis=1))
            if sum(map(len, held)) > _PAIRS_HELD:
                yield add_up(held)
                held = []
    if held:
        yield add_up(held)


def train(trusted: DataFrame) -> tuple[DataFrame, float]:
    """The terms (``key``, ``term``, and ``times``, how often it occurs) of a model of all whole
    texts in ``trusted``, and the probability of a word that none of them has. Texts without
    words don't count."""
    pairs = trusted.select("text").mapInPandas(_count_pairs, "before long, after long, n long")
    pairs = settle(pairs.groupBy("before", "after").agg(F.sum("n").alias("n")), "pairs")
    words = settle(pairs.groupBy("after").agg(F.count("*").alias("n"), F.sum("n").alias("times")), "words")
    off = _discount(words)
    total, spared, types = words.agg(F.sum("n"), F.sum(off), F.count("*")).first()
    unknown = spared / total / (types + 1) if total else 1.0
    words = words.select("after", "times", ((F.col("n") - off) / float(total or 1) + unknown).alias("p"))
    off = _discount(pairs)
    contexts = settle(pairs.groupBy("before").agg(F.sum(off).alias("spared"), F.sum("n").alias("total")), "contexts")
    seen = pairs.withColumn("above", F.col("n") - off).join(contexts, "before").join(words.drop("times"), "after")
    terms = (
        words.select(F.col("after").alias("key"), F.log(F.col("p") / unknown).alias("term"), "times")
        .unionByName(contexts.select(F.col("before").alias("key"), F.log(F.col("spared") / F.col("total")).alias("term"), F.col("total").alias("times")))
        .groupBy("key")
        .agg(F.sum("term").alias("term"), F.max("times").alias("times"))
        .unionByName(
            seen.select(_pair_key().alias("key"), F.log1p(F.col("above") / F.col("spared") / F.col("p")).alias("term"), F.col("n").alias("times"))
        )
    )
    return settle(terms, "terms"), unknown


class CommonTerms(NamedTuple):
    """``keys`` in order with their ``terms``, and a bit for each remainder by
    ``MAP_BITS`` that the key of another term has."""

    keys: np.ndarray
    terms: np.ndarray
    others: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The term of each key, 0 without one, and which may be among the others."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        bit = keys & (MAP_BITS - 1)
        return np.where(found, self.terms[at], 0.0), ~found & ((self.others[bit >> 6] >> (bit & 63)) & 1).astype(bool)


def _split_terms(terms: DataFrame, most: int) -> tuple[CommonTerms, DataFrame]:
    """The terms that occur at least so often, with the least power of two that
    leaves no more than ``most``, and the table of the others."""
    power = F.floor(F.log2("times")).cast("int")
    sizes = {r["power"]: r["n"] for r in terms.groupBy(power.alias("power")).agg(F.count("*").alias("n")).collect()}
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= most:
        least -= 1
        held += sizes.get(least, 0)
    common = terms.where(power >= least).select("key", "term").toArrow()
    others = terms.where(power < least).select("key", "term")
    bit = F.col("key").bitwiseAND(F.lit(MAP_BITS - 1))
    marks = others.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")).toArrow()
    table = np.zeros(MAP_BITS >> 6, np.int64)
    table[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    if not common.num_rows:
        return CommonTerms(np.zeros(1, np.int64), np.zeros(1), table), others
    keys = common["key"].to_numpy()
    order = np.argsort(keys)
    return CommonTerms(keys[order], common["term"].to_numpy()[order], table), others


def add_perplexity(rows: DataFrame, terms: DataFrame, unknown: float, *, common_terms: int = COMMON_TERMS) -> DataFrame:
    """``rows`` with ``perplexity`` in place of ``text``; null where a text has no words."""
    common, others = _split_terms(terms, common_terms)
    shared = rows.sparkSession.sparkContext.broadcast(common)

    @F.pandas_udf("total double, predicted long, others array<long>")
    def add_terms(texts: pd.Series) -> pd.DataFrame:
        held = texts.tolist()
        out = []
        for first, last in slices(held):
            line, starts = _lines(held[first:last])
            pairs = np.append(_pair_keys(line), 0)
            own, open_words = shared.value.look_up(line)
            joint, open_pairs = shared.value.look_up(pairs)
            ends = np.append(starts[1:], len(line)) - 1
            joint[ends], open_pairs[ends] = 0.0, False
            for total, start, end in zip(np.add.reduceat(own + joint, starts), starts, ends):
                part = slice(start, end + 1)
                out.append((total, end - start, np.concatenate([line[part][open_words[part]], pairs[part][open_pairs[part]]])))
        return pd.DataFrame(out, columns=["total", "predicted", "others"])

    kept = [c for c in rows.columns if c != "text"]
    summed = settle(rows.select(*kept, add_terms("text").alias("sums"), F.monotonically_increasing_id().alias("row_number")), "known-terms")
    rest = (
        summed.select("row_number", F.explode("sums.others").alias("key"))
        .join(others, "key")
        .groupBy("row_number")
        .agg(F.sum("term").alias("rest"))
    )
    log = -(F.col("sums.total") + F.coalesce("rest", F.lit(0.0))) / F.col("sums.predicted") - math.log(unknown)
    return summed.join(rest, "row_number", "left").select(
        *kept, F.when(F.col("sums.predicted") > 1, F.round(F.exp(log), 6)).alias("perplexity")
    )


def score_quality(docs: DataFrame, trusted: DataFrame, *, quantile: float = 0.995) -> DataFrame:
    """Perplexity of each row of ``docs`` (``doc_id``, ``text``, ``lang``) under a model of
    ``trusted`` (``text``, ``lang``): ``doc_id``, ``lang``, ``perplexity``, ``threshold``, ``kept``.

    Each language gives the tenth of its trusted texts with the least hashes, one at least, to
    set its threshold: the given quantile of their perplexities. The model learns from the
    others. A language without trusted texts gets the threshold of all. Without any, every
    text with words is kept. Null, empty and blank texts have no perplexity and aren't kept."""
    place = F.shiftrightunsigned(F.xxhash64("text"), 16)  # quantiles are exact up to 53 bits
    cuts = settle(trusted.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx(place, 0.1, 10_000).alias("cut")), "held-out")
    split = trusted.join(cuts, F.col("lang").eqNullSafe(F.col("of"))).select("lang", "text", (place <= F.col("cut")).alias("unseen"))
    terms, unknown = train(split.where("NOT unseen"))
    known = settle(add_perplexity(split.where("unseen").select("lang", "text"), terms, unknown), "calibration")
    cut = F.percentile_approx("perplexity", quantile, 10_000)
    limits = settle(known.groupBy(F.col("lang").alias("of")).agg(cut.alias("own")), "thresholds")
    overall = known.agg(cut).first()[0]
    return (
        add_perplexity(docs.select("doc_id", "lang", "text"), terms, unknown)
        .join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumn("threshold", F.coalesce("own", F.lit(overall).cast("double")))
        .select("doc_id", "lang", "perplexity", "threshold",
                (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("kept"))
    )
