"""N-best SentencePiece segmentation and decoding.

A text's lattice has an edge for each piece at each place. A forward Viterbi pass
gives the best score up to every place. It serves as the exact remaining cost for
an A* search that runs backward from the end, so segmentations come out best
first and no path is followed that isn't among the best.

No piece of these vocabularies reaches over the start of a run of spaces, and in
most none joins letters to other characters. Every segmentation is cut there, so
the passes run on these words, once for each distinct one that a worker meets. New
words are taken in order, so that each goes on from the letters it shares with the one
before. The forward pass also finds how much a word's second best loses. Only the few words
that lose least can differ in the best segmentations of the text, and only these
are searched.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from userlake.llm.words import slices

_LETTER = r"[^\W\d_²³¹\u2070-\u209f]"
#: Words as letters or other characters with the spaces before, and as all between spaces.
_CUTS = (re.compile(rf" *(?:{_LETTER}+|(?:(?!{_LETTER}| ).)+)| +", re.DOTALL), re.compile(r" *[^ ]+| +"))
#: Bytes that the words known to a worker may take, and what one takes besides 8 for each letter.
_CACHED, _ENTRY = 64 << 20, 300
_EXACT = 1 << 20
#: Characters whose words are looked at together.
_TOGETHER = 1 << 21
#: The place before a word.
_START = (0.0, -math.inf, 0, b"")


class Change(NamedTuple):
    """From the best segmentation, ``drop`` ids from ``at`` on give way to ``ids``."""

    at: int
    drop: int
    ids: list[int]


class PieceLattice:
    """Pieces of a SentencePiece model with log-probabilities.

    ``pieces`` gives id, text (with spaces) and log-probability; ``byte_ids`` the ids
    of the 256 bytes. A character without a piece is one edge, its UTF-8 bytes, at
    ``rare`` for each.

    Scores are rounded to a millionth or so, a power of two, so that sums of them are exact.
    Otherwise equal segmentations of a long run of one letter would differ by rounding
    errors, and the search would follow all of them."""

    def __init__(self, pieces: Sequence[tuple[int, str, float]], byte_ids: Sequence[int]):
        fitting = [cut for cut in _CUTS if all(cut.fullmatch(text) for _, text, _ in pieces)]
        if not fitting:
            raise ValueError("a piece reaches over the start of a word")
        self.words = fitting[0]
        self.scores = {text: (round(score * _EXACT) / _EXACT, (i,)) for i, text, score in pieces}
        self.longest = max((len(t) for t in self.scores), default=1)
        #: Scores of pieces with their ids as bytes, and False for texts that only end a piece.
        self.ends = {t[k:]: False for t in self.scores for k in range(1, len(t))}
        self.ends |= {t: (score, array("i", ids).tobytes()) for t, (score, ids) in self.scores.items()}
        self.byte_ids = list(byte_ids)
        self.rare = min((s for s, _ in self.scores.values()), default=0.0) - 10
        self.bytes = {i: text.encode() for i, text, _ in pieces} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self._known: dict[str, tuple[bytes, float, float]] = {}
        self._older: dict[str, tuple[bytes, float, float]] = {}
        self._searched: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}
        self._held = 0

    @classmethod
    def load(cls, model_file: str) -> PieceLattice:
        """Reads a model with byte pieces. Files of merge-trained models hold ranks
        instead of probabilities (all whole numbers); Zipf's law turns these into
        probabilities."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        if all(s <= 0 and s == int(s) for s in scores):
            total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
            scores = [-math.log(1 - s) - total for s in scores]
        return cls([(i, model.id_to_piece(i).replace("▁", " "), s) for i, s in zip(plain, scores)], byte_ids)

    def _raw(self, char: str) -> tuple[float, tuple[int, ...]]:
        raw = char.encode("utf-8", "surrogatepass")
        return self.rare * len(raw), tuple(self.byte_ids[b] for b in raw)

    def _forward(self, word: str, path: list[tuple]) -> None:
        """Adds the places of ``word`` that ``path`` doesn't have yet: the best and second best score
        up to each, where the last edge of the best path to it starts, and the ids of that
        edge. Of equal paths the one whose last edge is longest counts."""
        lookup = self.ends.get
        for end in range(len(path), len(word) + 1):
            at = start = end - 1
            found = lookup(word[start])
            if not found:
                score, ids = self._raw(word[start])
                found = score, array("i", ids).tobytes()
            score, own = found
            before = path[start]
            top, spare = before[0] + score, before[1] + score
            while start:
                start -= 1
                found = lookup(word[start:end])
                if found:
                    before = path[start]
                    total = before[0] + found[0]
                    if total >= top:
                        other = before[1] + found[0]
                        spare = other if other > top else top
                        top, at, own = total, start, found[1]
                    elif total > spare:
                        spare = total
                elif found is None:
                    break
            path.append((top, spare, at, own))

    def _learn(self, words: set[str]) -> None:
        """Adds to the known words the ids of their best segmentation, its score, and what the
        second best loses. When they take too much room, those not met since the last time go."""
        if self._held > _CACHED // 2:
            self._older, self._known, self._searched, self._held = self._known, {}, {}, 0
        before, path = "", [_START]
        for word in sorted(words.difference(self._known)):
            self._held += _ENTRY + 8 * len(word)
            if word in self._older:
                self._known[word] = self._older[word]
                continue
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del path[same + 1 :]
            self._forward(word, path)
            before, end, parts = word, len(word), []
            while end:
                _, _, end, own = path[end]
                parts.append(own)
            parts.reverse()
            self._known[word] = b"".join(parts), path[-1][0], path[-1][0] - path[-1][1]

    def _options(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a known word, with what each loses."""
        found = self._searched.get((word, n))
        if not found:
            raw, score, _ = self._known[word]
            own = tuple(np.frombuffer(raw, np.int32).tolist())
            found = [(0.0, own)] + [(max(0.0, score - s), x) for s, x in self.search(word, n) if x != own]
            self._searched[word, n] = found
            self._held += len(found) * (_ENTRY + 8 * len(word))
        return found

    def search(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of ``word``, with their scores. Each step back is held
        as its piece and a link to the step after it; of equal scores the one closer to the
        start goes on first."""
        path = [_START]
        self._forward(word, path)
        best = [place[0] for place in path]
        steps: list[tuple[tuple[int, ...], int]] = [((), -1)]
        found, queue = [], [(-best[-1], len(word), 0, 0.0)]
        while queue and len(found) < n:
            cost, end, step, after = heapq.heappop(queue)
            if end == 0:
                ids: list[int] = []
                while step:
                    own, step = steps[step]
                    ids += own
                found.append((-cost, tuple(ids)))
                continue
            for start in range(max(0, end - self.longest), end):
                edge = self.scores.get(word[start:end]) or (self._raw(word[start]) if start == end - 1 else None)
                if edge:
                    steps.append((edge[1], step))
                    heapq.heappush(queue, (-(best[start] + edge[0] + after), start, len(steps) - 1, edge[0] + after))
        return found

    def encode(self, text: str | None, n: int) -> tuple[np.ndarray, list[tuple[float, list[Change]]]]:
        """Ids of the best segmentation, and score and changes of each of the ``n``
        best. Null is encoded as the empty text, which has no pieces."""
        return self.encode_all([text], n)[0]

    def encode_all(self, texts: Sequence[str | None], n: int) -> list[tuple[np.ndarray, list[tuple[float, list[Change]]]]]:
        """``encode`` for each of ``texts``; faster, as their new words are looked at together."""
        words = [self.words.findall(" " + text) if text else [] for text in texts]
        distinct = set().union(*words)
        if not distinct:
            return [(np.zeros(0, np.int32), [(0.0, [])]) for _ in texts]
        self._learn(distinct)
        raw, scores, losses = zip(*map(self._known.__getitem__, distinct))
        number = dict(zip(distinct, range(len(distinct))))
        at = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64)
        sizes = np.array([len(r) // 4 for r in raw])
        places = np.append(0, np.cumsum(sizes[at]))
        pieces = np.arange(places[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - places[:-1], sizes[at])
        ids = np.frombuffer(b"".join(raw), np.int32)[pieces]
        scores, losses = np.array(scores)[at], np.array(losses)[at]
        out, first = [], 0
        for own in words:
            last = first + len(own)
            best = self._best(own, float(scores[first:last].sum()), losses[first:last], places[first : last + 1] - places[first], n)
            out.append((ids[places[first] : places[last]], best))
            first = last
        return out

    def _best(self, words: list[str], total: float, loss: np.ndarray, places: np.ndarray, n: int) -> list[tuple[float, list[Change]]]:
        """Score and changes of each of the ``n`` best segmentations of a text. ``total`` is the score
        of the best, ``loss`` what each word's second best loses, ``places`` where its ids start."""
        near = np.argsort(loss, kind="stable")[: n - 1] if len(loss) < 4 * n else np.argpartition(loss, n - 1)[: n - 1]
        near = sorted(int(i) for i in near if loss[i] < math.inf)
        options = [self._options(words[i], n) for i in near]
        start = (0,) * len(near)
        queue, seen, out = [(0.0, start)], {start}, []
        while queue and len(out) < n:
            lost, choice = heapq.heappop(queue)
            out.append((total - lost, [
                Change(int(places[i]), int(places[i + 1] - places[i]), list(options[k][c][1])) for k, (i, c) in enumerate(zip(near, choice)) if c
            ]))
            for k, c in enumerate(choice):
                step = choice[:k] + (c + 1,) + choice[k + 1 :]
                if c + 1 < len(options[k]) and step not in seen:
                    seen.add(step)
                    heapq.heappush(queue, (math.fsum(o[c][0] for o, c in zip(options, step)), step))
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``; exactly the encoded one for every segmentation."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_older": {}, "_searched": {}, "_held": 0}


def apply_changes(ids: Sequence[int], changes: Sequence[Change]) -> list[int]:
    """The whole segmentation that ``changes`` describe."""
    out = list(ids)
    for at, drop, new in sorted(changes, reverse=True):
        out[at : at + drop] = new
    return out


def encode_documents(docs: DataFrame, lattice: PieceLattice, *, n: int = 4, carry: Sequence[str] = ()) -> DataFrame:
    """Encodes the whole text of each row of ``docs`` (``doc_id``, ``text``; of the
    other columns, those in ``carry`` are added to the result).

    Returns ``doc_id``, ``token_ids`` (the best segmentation), ``segmentations`` (the
    ``n`` best, best first: ``score`` and the changes that make it of ``token_ids``) and
    ``round_trip``, whether ``token_ids`` decode to the text. Null and empty texts have
    no tokens and one segmentation."""
    shared = docs.sparkSession.sparkContext.broadcast(lattice)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            for first, last in slices(batch["text"].tolist(), _TOGETHER):
                part = batch.iloc[first:last]
                found = model.encode_all(part["text"].tolist(), n)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "token_ids": [ids for ids, _ in found],
                    "segmentations": [[{"score": s, "changes": [c._asdict() for c in changes]} for s, changes in best] for _, best in found],
                    "round_trip": [model.decode(ids.tolist()) == (t or "") for (ids, _), t in zip(found, part["text"])],
                    **{c: part[c] for c in carry},
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    changes = "array<struct<at: int, drop: int, ids: array<int>>>"
    carried = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select("doc_id", "text", *carry).mapInPandas(
        encode,
        f"doc_id {kind}, token_ids array<int>, segmentations array<struct<score: double, changes: {changes}>>, round_trip boolean{carried}",
    )
