"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's vector is the sum of three hashed embeddings: those of the word and of
its first four and six bytes, so unseen forms of a known stem count too. Filters
of several widths slide over the whole text; the largest response of each feeds
a logistic output. As the maximum ignores position and length, one passage marks
a long text as well as a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.llm.words import hash_words, slices
from userlake.settle import settle

WIDTHS = (1, 2, 3)
PREFIXES = (4, 6)
#: No text with a lower score is rejected, whatever the calibration rows say.
LEAST_THRESHOLD = 0.3
#: Weights are averaged in so many parts.
_PARTS = 64
_PAD = max(WIDTHS)
_SPAN = 1 << 16


@dataclass
class ToxicityModel:
    """``filters`` has a matrix for each width; a text is rejected when its score
    reaches the threshold of its language, or ``default`` for other languages."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default: float = 0.5

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        best = np.full((len(texts), len(self.biases)), -np.inf, np.float32)
        for first, last in slices(texts):
            for rows, starts, owners in _spans(texts[first:last], len(self.embeddings) - 1):
                vectors = _vectors(self.embeddings, rows)
                found = np.concatenate([_pool(vectors, starts, f)[0] for f in self.filters], axis=1)
                np.maximum.at(best, first + owners, found)
        hidden = np.maximum(best + self.biases, 0)
        return np.round(1 / (1 + np.exp(-(hidden @ self.output + self.offset).astype(np.float64))), 6)


    def weights(self) -> np.ndarray:
        """All weights in one row."""
        arrays = [self.embeddings, *self.filters, self.biases, self.output, np.float32(self.offset)]
        return np.concatenate([np.ravel(a) for a in arrays])

    def with_weights(self, weights: np.ndarray) -> ToxicityModel:
        """A model of this shape with other weights."""
        shapes = [a.shape for a in (self.embeddings, *self.filters, self.biases, self.output)]
        parts = np.split(weights.astype(np.float32), np.cumsum([np.prod(s) for s in shapes]))
        embeddings, *filters, biases, output = [p.reshape(s) for p, s in zip(parts, shapes)]
        return ToxicityModel(embeddings, filters, biases, output, float(parts[-1][0]))


def _spans(texts: Sequence[str | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of up to some 65,000 words: embedding rows of each word, where
    each text's part starts, and the texts' numbers. Parts end in padding; those
    of one text overlap by a filter's width."""
    words = hash_words(texts, PREFIXES)
    ids = np.stack([words.hashes, *words.prefixes], axis=1)
    ids = ((ids + np.arange(ids.shape[1], dtype=np.uint64)) % np.uint64(size)).astype(np.int64)
    parts = [
        (i, at, min(at + _SPAN, end))
        for i, (start, end) in enumerate(zip(words.ends[:-1], words.ends[1:]))
        for at in range(start, max(end, start + 1), _SPAN - _PAD)
    ]
    at = 0
    while at < len(parts):
        held, room = [], _SPAN
        while at < len(parts) and (not held or room >= parts[at][2] - parts[at][1]):
            held.append(parts[at])
            room -= parts[at][2] - parts[at][1] + _PAD
            at += 1
        lengths = np.array([b - a for _, a, b in held])
        starts = np.concatenate([[0], np.cumsum(lengths + _PAD)])
        rows = np.full((starts[-1], ids.shape[1]), size, np.int64)
        first, last = held[0][1], held[-1][2]
        if lengths.sum() == last - first:
            rows[np.arange(last - first) + np.repeat(starts[:-1] - (np.cumsum(lengths) - lengths), lengths)] = ids[first:last]
        else:
            for s, (_, a, b) in zip(starts, held):
                rows[s : s + b - a] = ids[a:b]
        yield rows, starts, np.array([i for i, _, _ in held])


def _vectors(embeddings: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sum(embeddings.take(column, axis=0) for column in rows.T)


def _pool(vectors: np.ndarray, starts: np.ndarray, weights: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The largest response of each filter in each part, and where it is."""
    width = len(weights)
    n = len(vectors) - width + 1
    out = weights[0].T @ vectors[:n].T
    for k in range(1, width):
        out += weights[k].T @ vectors[k : k + n].T
        ends = starts[1:] - k
        out[:, ends[ends < n]] = -np.inf
    if where:
        at = np.stack([a + out[:, a:b].argmax(axis=1) for a, b in zip(starts[:-1], starts[1:])])
        return np.take_along_axis(out, at.T, axis=1).T, at
    return np.maximum.reduceat(out, starts[:-1], axis=1).T, None


def untrained(*, buckets: int = 1 << 18, size: int = 16, filters: int = 12, seed: int = 7) -> ToxicityModel:
    """A model with small random weights."""
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    model = ToxicityModel(
        normal(0.05, buckets + 1, size), [normal(0.3, w, size, filters) for w in WIDTHS],
        np.zeros(filters * len(WIDTHS), np.float32), normal(0.1, filters * len(WIDTHS)), 0.0,
    )
    model.embeddings[-1] = 0
    return model


def train(
    texts: Sequence[str | None], labels: Sequence[int], *, start: ToxicityModel | None = None, passes: int = 3, steps: int = 400, seed: int = 7
) -> ToxicityModel:
    """Fits the classifier by stochastic gradient descent with step sizes that
    shrink with each weight's past gradients. Labels are 0 or 1. A step takes 32
    texts; there are ``passes`` over the texts, or more where these make fewer
    than ``steps``. ``start`` is a model to go on from; it stays as it is."""
    rng = np.random.default_rng(seed)
    start = start or untrained()
    model = start.with_weights(start.weights())
    buckets, size = len(model.embeddings) - 1, model.embeddings.shape[1]
    filters = model.filters[0].shape[2]
    labels = np.asarray(labels, np.float32)
    past = np.full(len(model.embeddings), 1e-3, np.float32)
    small = [*model.filters, model.biases, model.output]
    past_small = [np.full_like(w, 1e-2) for w in small]
    order = np.arange(len(texts))
    batches = max(1, len(order) // 32)
    for _ in range(max(passes, -(-steps // batches))):
        rng.shuffle(order)
        for batch in np.array_split(order, batches):
            for rows, starts, owners in _spans([texts[i] for i in batch], buckets):
                vectors = _vectors(model.embeddings, rows)
                found, places = zip(*[_pool(vectors, starts, f, where=True) for f in model.filters])
                hidden = np.concatenate(found, axis=1) + model.biases
                active = np.maximum(hidden, 0)
                wrong = 1 / (1 + np.exp(-(active @ model.output + model.offset))) - labels[batch[owners]]
                back = wrong[:, None] * model.output * (hidden > 0) / len(batch)
                moves: list[np.ndarray] = []
                touched, by = [], []
                for w, (weights, at) in enumerate(zip(model.filters, places)):
                    own = back[:, w * filters : (w + 1) * filters]
                    move = np.empty_like(weights)
                    for k in range(len(weights)):
                        move[k] = np.einsum("df,dfs->sf", own, vectors[at + k])
                        touched.append(rows[at + k].reshape(-1, rows.shape[1]))
                        by.append((own[:, :, None] * weights[k].T).reshape(-1, size))
                    moves.append(move)
                moves += [back.sum(axis=0), active.T @ wrong / len(batch)]
                for weights, move, seen in zip(small, moves, past_small):
                    seen += move**2
                    weights -= 0.05 * move / np.sqrt(seen)
                model.offset -= 0.1 * float(wrong.mean())
                touched, by = np.concatenate(touched), np.concatenate(by)
                used, place = np.unique(touched, return_inverse=True)
                sums = np.zeros((len(used), size), np.float32)
                for column in place.reshape(touched.shape).T:
                    np.add.at(sums, column, by)
                past[used] += (sums**2).mean(axis=1)
                model.embeddings[used] -= 0.05 * sums / np.sqrt(past[used])[:, None]
                model.embeddings[-1] = 0
    return model


def _threshold(scores: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The middle of the gap at the cut with the best F-score, in which precision
    counts twice as much as recall: a clean text lost is worse than a toxic one kept.
    Of the ``rows`` with each score so many are ``toxic``."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    best = int((1.25 * hits / (np.cumsum(rows[order]) + 0.25 * hits[-1])).argmax())
    ordered = scores[order]
    return max(LEAST_THRESHOLD, float((ordered[best] + (ordered[best + 1] if best + 1 < len(ordered) else 0)) / 2))


def _learned(rows: DataFrame, start: ToxicityModel | None) -> DataFrame:
    """How far each ``learner`` of ``rows`` moves the weights of the model ``start``, in parts. Without
    such a model it makes several passes over the texts, otherwise one, and the weights
    themselves are returned. Most weights stay as they are, and zeros take little room."""
    shared = rows.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = model = shared.value
        for batch in batches:
            model = train(batch["text"].tolist(), batch["toxic"].tolist(), start=model, **({"passes": 1, "steps": 0} if start else {}))
        moved = model.weights() - start.weights() if start else model.weights()
        yield pd.DataFrame({"part": range(_PARTS), "weights": [w.tobytes() for w in np.array_split(moved, _PARTS)]})

    in_order = rows.repartition("learner").sortWithinPartitions("learner", "at").select("learner", "text", "toxic")
    return in_order.groupBy("learner").applyInPandas(learn, "part int, weights binary")


def _averaged(learned: DataFrame, start: ToxicityModel) -> DataFrame:
    """Each weight's mean over the learners that moved it from where it was at the ``start``. So a
    word that only one of them met counts in full."""
    shared = learned.sparkSession.sparkContext.broadcast(start.weights())

    def average(key: tuple[int], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        old = np.array_split(shared.value, _PARTS)[key[0]]
        total, moved = np.zeros(len(old)), np.zeros(len(old))
        for batch in batches:
            for weights in batch["weights"]:
                step = np.frombuffer(weights, np.float32)
                total += step
                moved += step != 0
        yield pd.DataFrame({"part": [key[0]], "weights": [(old + total / np.maximum(moved, 1)).astype(np.float32).tobytes()]})

    return learned.groupBy("part").applyInPandas(average, "part int, weights binary")


def _collected(parts: DataFrame) -> ToxicityModel:
    weights = [np.frombuffer(r["weights"], np.float32) for r in sorted(parts.collect(), key=lambda r: r["part"])]
    return untrained().with_weights(np.concatenate(weights))


def _set_thresholds(model: ToxicityModel, held: DataFrame) -> None:
    """Sets the thresholds by the scores of all rows ``held`` back, counted in steps of 0.0001."""
    counted = settle(
        score_toxicity(held, model)
        .groupBy(F.coalesce("lang", F.lit("")).alias("lang"), F.round("score", 4).alias("score"))
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("rows")),
        "toxicity-scores",
    )
    enough = "least(sum(toxic), sum(rows) - sum(toxic)) >= 20"
    langs = counted.groupBy("lang").agg(F.expr(enough).alias("enough")).where("enough").select("lang")
    total = counted.groupBy("score").agg(F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows")).toPandas()
    if min(total["toxic"].sum(), (total["rows"] - total["toxic"]).sum()) < 20:
        return
    model.default = _threshold(*[total[c].to_numpy() for c in ("score", "toxic", "rows")])
    for lang, own in counted.join(langs, "lang").toPandas().groupby("lang"):
        model.thresholds[str(lang)] = _threshold(*[own[c].to_numpy() for c in ("score", "toxic", "rows")])


def fit(docs: DataFrame, labels: DataFrame, *, first: int = 8_000, learners: int = 64, calibration: float = 0.25) -> ToxicityModel | None:
    """Trains on all texts of ``docs`` (``doc_id``, ``text``, ``lang``) with a label in ``labels``
    (``doc_id``, ``toxic``).

    One task fits a model to the ``first`` texts by a hash of ``doc_id``. If there are more, all
    are dealt to up to ``learners`` tasks, which go on from that model, each with its own
    texts, and the weights they arrive at are averaged.

    A part of the texts, ``calibration``, sets the thresholds instead: one for each
    language with at least 20 of its rows of either label, one for all others. With
    fewer rows altogether the threshold is 0.5. A document labelled more than once is
    toxic if any label says so; of several texts under one ``doc_id`` one counts. Rows
    without a label don't count. Without rows of both labels there is no model: None."""
    marks = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = settle(
        docs.select("doc_id", "text", "lang")
        .join(marks, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min(F.struct("text", "lang")).alias("d"))
        .select("toxic", "d.*", F.xxhash64("doc_id").alias("at")),
        "labelled-texts",
    )
    cut = F.lit(int(calibration * 2**64) - 2**63)
    used = rows.where(F.col("at") >= cut)
    found = used.agg(F.count(F.lit(1)).alias("rows"), F.sum("toxic").alias("toxic")).first()
    if not found["toxic"] or found["toxic"] == found["rows"]:
        return None
    # The hashes alone tell which texts come first, so that no others are moved.
    last = used.select("at").orderBy("at").limit(first).agg(F.max("at")).first()[0]
    model = _collected(_learned(used.where(F.col("at") <= last).withColumn("learner", F.lit(0)), None))
    if found["rows"] > first:
        dealt = used.withColumn("learner", F.pmod("at", F.lit(min(learners, -(-found["rows"] // first)))))
        model = _collected(_averaged(_learned(dealt, model), model))
    _set_thresholds(model, rows.where(F.col("at") < cut))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``rejected``, whether it reaches
    the threshold of ``lang``.

    Only ``text`` enters the score, and all of it. Null and empty texts get the
    score of a text without any telling word. Without a model all scores are 0 and
    nothing is rejected. Columns named ``score`` or ``rejected`` are replaced."""
    docs = docs.drop("score", "rejected")
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "rejected": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(text.tolist()))

    limit = F.lit(model.default)
    for lang, threshold in model.thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return docs.withColumn("score", score("text")).withColumn("rejected", F.col("score") >= limit)
