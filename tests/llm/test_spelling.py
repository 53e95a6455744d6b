"""Spelling variants against a comparison of all pairs, on words made up here."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import spelling

ALPHABET = "abcé"


def edits(word):
    cuts = range(len(word) + 1)
    near = {word[:i] + c + word[i:] for i in cuts for c in ALPHABET}
    near |= {word[:i] + c + word[i + 1 :] for i in cuts[:-1] for c in ALPHABET}
    return (near | {word[:i] + word[i + 1 :] for i in cuts[:-1]}) - {word}


def expected(counts, letters, times):
    known = {w: n for w, n in counts.items() if len(w) >= letters and n >= times}
    near = {w: edits(w) & known.keys() for w in known}
    form = {}
    for w in known:
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 2 * known[w] else None
    rows = set()
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, known[w], len(near[w]), known.get(form[w])))
    return rows


@pytest.mark.parametrize("block, chunk", [(40, 200), (spelling.BLOCK, spelling.CHUNK)])
def test_variants_match_all_pairs(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    rng = np.random.default_rng(4)
    counts = Counter()
    for size in rng.integers(1, 9, 1500):
        counts["".join(rng.choice(list(ALPHABET), size))] += int(rng.integers(1, 60))
    counts["a" * 3000] += 3
    counts["a" * 2999 + "b"] += 9
    # Some words are counted in two rows.
    rows = [(w, n) for w, n in counts.items()] + [("aaaaa", 2), (None, 5)]
    counts["aaaaa"] += 2
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"), 3, 4).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(counts, 3, 4)


def test_sorted_texts_one_edit_apart():
    texts = sorted("".join(t) for n in range(6) for t in itertools.product("abc", repeat=n))
    cells = np.repeat([4, 9], len(texts))
    a, b = spelling.one_edit_apart(cells, texts * 2)
    found = set(zip(a.tolist(), b.tolist()))
    place = {t: i for i, t in enumerate(texts)}
    wanted = {tuple(sorted((i, place[u]))) for t, i in place.items() for u in edits(t) if u in place}
    assert len(a) == len(found) and found == {(i + k, j + k) for i, j in wanted for k in (0, len(texts))}


def test_words_of_documents(spark):
    rows = [(1, "Élan élan ÉLAN two2Two x_x", "w"), (2, None, "w"), (3, " ", "w"), (None, "one", None)]
    found = {tuple(r) for r in spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()}
    assert found == {(1, "Élan", 2), (1, "élan", 1), (1, "two", 2), (1, "x", 2), (None, "one", 1)}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.document_words(empty)).isEmpty()
