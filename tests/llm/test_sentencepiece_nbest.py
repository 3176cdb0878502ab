"""N-best segmentations against all segmentations of short texts."""

import itertools
import os
import random
import sys
import time

import pytest

from userlake.llm.sentencepiece_nbest import Change, PieceLattice, apply_changes, encode_documents

PIECES = [" ", "a", "b", "c", " a", " b", "ab", "bc", "abc", " ab", "ca", "aa", ",", "  "]


@pytest.fixture(scope="module")
def lattice():
    rng = random.Random(5)
    return PieceLattice([(300 + i, p, -rng.uniform(1, 9)) for i, p in enumerate(PIECES)], list(range(256)))


def all_segmentations(lattice, text):
    if not text:
        return [(0.0, ())]
    out = []
    for end in range(1, len(text) + 1):
        edge = lattice.scores.get(text[:end]) or (lattice._raw(text[0]) if end == 1 else None)
        if edge:
            out += [(edge[0] + s, edge[1] + ids) for s, ids in all_segmentations(lattice, text[end:])]
    return out


def test_best_segmentations_equal_brute_force(lattice):
    rng = random.Random(1)
    for _ in range(150):
        text = "".join(rng.choice("aabbcc  ,é") for _ in range(rng.randrange(1, 11)))
        want = sorted(all_segmentations(lattice, " " + text), reverse=True)
        ids, best = lattice.encode(text, 6)
        assert [s for s, _ in best] == pytest.approx([s for s, _ in want[:6]])
        whole = [tuple(apply_changes(ids.tolist(), changes)) for _, changes in best]
        assert len(set(whole)) == len(whole) and set(whole) <= {i for _, i in want}
        assert all(lattice.decode(w) == text for w in whole)


def test_long_runs_of_letters_take_linear_time(lattice):
    """40,000 letters without a space, all equal or not."""
    rng = random.Random(2)
    for text in ("a" * 40_000, "".join(rng.choice("abc") for _ in range(40_000))):
        begin = time.monotonic()
        ids, best = lattice.encode(text, 4)
        assert time.monotonic() - begin < 10
        whole = [tuple(apply_changes(ids.tolist(), changes)) for _, changes in best]
        assert len(set(whole)) == 4 and all(lattice.decode(w) == text for w in whole)


def test_known_words_take_bounded_memory():
    """Texts with 450,000 words, all different."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    lattice = PieceLattice([(i, p, -1.0 - i) for i, p in enumerate(" " + letters)], list(range(256)))
    most = 0
    for a, b in itertools.product(letters, repeat=2):
        lattice.encode(" ".join(a + b + c + d for c, d in itertools.product(letters, repeat=2)), 1)
        if b == "z":
            most = max(most, sum(sys.getsizeof(w) + sys.getsizeof(e) + sys.getsizeof(e[0]) for w, e in lattice._known.items()))
    assert most < 64 << 20


def test_new_words_go_on_from_shared_letters(monkeypatch):
    """Of 676 words with three equal letters in front, each takes up a place or two only."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    lattice = PieceLattice([(300 + i, p, -1.0 - i) for i, p in enumerate([" ", *letters, "ab", "bc", "abc"])], list(range(256)))
    places, forward = [], PieceLattice._forward

    def counted(self, word, path):
        places.append(len(word) + 1 - len(path))
        forward(self, word, path)

    monkeypatch.setattr(PieceLattice, "_forward", counted)
    texts = ["abc" + c + d for c, d in itertools.product(letters, repeat=2)]
    together = lattice.encode_all([*texts, None, ""], 1)
    assert len(places) == len(texts) and sum(places) < 2 * len(texts)
    assert [lattice.decode(ids) for ids, _ in together[:-2]] == texts
    assert [best for _, best in together[-2:]] == [[(0.0, [])]] * 2


def test_pieces_over_word_starts_are_refused():
    with pytest.raises(ValueError):
        PieceLattice([(1, "a b", -1.0)], list(range(256)))


def test_documents_with_a_public_vocabulary(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = PieceLattice.load(os.path.join(folder, "piece_bpe_32k.model"))
    texts = ["Hello world", "", None, " two  spaces \n\ttab ", "▁ é 梦🎉 it's x2_y", "word " * 50_000, "Hello world"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, token_ids string"), model).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for row, text in zip(got, texts):
        assert row.round_trip
        for option in row.segmentations[:2]:
            changes = [Change(*c) for c in option.changes]
            assert model.decode(apply_changes(row.token_ids, changes)) == (text or "")
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
