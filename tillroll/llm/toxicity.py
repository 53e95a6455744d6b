"""Toxicity scores from a factorization machine over hashed terms.

Every distinct word of a text gives three features: the word, and its first
four and six letters, which stand for its inflected forms. Besides a weight per feature, the
machine learns a short vector per feature, and the product of two vectors is
the weight of the pair. So it can tell an insult aimed at a group from either
word alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.linking import batches_of
from tillroll.llm.storage import small_batches

SLOTS = 1 << 18
RANK = 4
STEMS = (4, 6)
#: Most labelled rows of each class that the machine is fitted on.
SAMPLE = 6000
#: Standard errors by which a feature's share must differ between the classes.
SIGNAL = 3.0
#: The same for a feature among the texts that hold a telling one. There are far
#: more such pairs than features, so more of them differ by chance.
PAIR_SIGNAL = 10.0
#: Fewest texts that must hold both features of a pair.
PAIR_TEXTS = 10
THRESHOLD = 0.7
#: Distinct words whose slots a worker remembers; frequent ones come first.
MEMORY = 150_000
_OTHER = re.compile(r"[\W\d_]+")
_KNOWN: dict[str, bytes] = {}


def _features(chunk: str) -> bytes:
    """Packed slots of a word and its stems; none for a chunk without letters."""
    word = _OTHER.sub("", chunk)
    terms = [word, *(f"{n} {word[:n]}" for n in STEMS)] if word else []
    slots = np.array([zlib.crc32(t.encode("utf-8", "replace")) % SLOTS for t in terms], np.int32).tobytes()
    if len(_KNOWN) < MEMORY:
        _KNOWN[chunk] = slots
    return slots


def text_features(text: str | None) -> np.ndarray:
    """Sorted distinct feature slots of a whole text."""
    known = _KNOWN
    return np.unique(np.frombuffer(b"".join([known.get(c) or _features(c) for c in set((text or "").lower().split())]), np.int32))


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-odds of texts whose features lie one after the other."""
        text = np.repeat(np.arange(len(sizes)), sizes)
        # Without any feature, the counts below are whole numbers.
        total = np.bincount(text, self.weights[slots], len(sizes)).astype(float)
        for column in self.factors.T:
            value = column[slots]
            total += (np.bincount(text, value, len(sizes)) ** 2 - np.bincount(text, value * value, len(sizes))) / 2
        return self.bias + total

    def scores(self, slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(slots, sizes), -30, 30)))


def _apart(found: list[np.ndarray], totals: list[int]) -> np.ndarray:
    """Standard errors by which the shares of two classes differ."""
    share = (found[0] + found[1]) / sum(totals)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / totals[0] + 1 / totals[1]))
    return np.abs(found[1] / totals[1] - found[0] / totals[0]) / error


def telling(texts: list[np.ndarray], labels: np.ndarray, signal: float = SIGNAL) -> np.ndarray:
    """Which features tell the classes apart. A long text holds thousands of
    neutral words, whose small random weights would add up."""
    sizes = np.array([len(t) for t in texts])
    slots = np.concatenate(texts)
    of = np.repeat(labels, sizes) == 1
    found = [np.bincount(slots[own], minlength=SLOTS) for own in (~of, of)]
    return (found[0] + found[1] >= 3) & (_apart(found, [(labels == 0).sum(), (labels == 1).sum()]) >= signal)


def telling_in_pairs(texts: list[np.ndarray], labels: np.ndarray, alone: np.ndarray, signal: float = PAIR_SIGNAL) -> np.ndarray:
    """Which features tell the classes apart among the texts that hold one of
    the features ``alone``. The name of a group may be as common in either
    class, and yet stand beside an insult in toxic texts only."""
    counts = np.bincount(np.concatenate(texts), minlength=SLOTS)
    names = np.flatnonzero(counts >= PAIR_TEXTS)
    place = np.full(SLOTS, -1)
    place[names] = np.arange(len(names))
    own = [p[p >= 0] for p in (place[t] for t in texts)]
    held = np.concatenate(own)
    text = np.repeat(np.arange(len(own)), [len(p) for p in own])
    text, held = text[alone[names[held]]], held[alone[names[held]]]
    order = held.argsort(kind="stable")
    found = np.zeros(len(names), bool)
    for holders in np.split(text[order], np.flatnonzero(np.diff(held[order])) + 1):
        sides = [holders[labels[holders] == value] for value in (0, 1)]
        if len(holders) < PAIR_TEXTS or not all(map(len, sides)):
            continue
        both = [np.bincount(np.concatenate([own[i] for i in side]), minlength=len(names)) for side in sides]
        # Shares of all features, not of the texts: where texts of one class are
        # longer, every common word is in more of them.
        found |= (both[0] + both[1] >= PAIR_TEXTS) & (_apart(both, [max(1, side.sum()) for side in both]) >= signal)
    told = np.zeros(SLOTS, bool)
    told[names[found]] = True
    return told


def fit(texts: list[np.ndarray], labels: np.ndarray, passes: int = 20, rate: float = 0.3, sparsity: float = 1e-4, batch: int = 64) -> FactorizationMachine:
    """Fit by adaptive gradient steps. Features that tell the classes apart get
    a weight and factors, those that do so only in pairs get factors. What
    doesn't earn its keep is drawn to zero."""
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 1e-3
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(SLOTS), np.zeros((SLOTS, RANK)))
    if len(np.unique(labels)) < 2:
        return model
    alone = telling(texts, labels)
    common = alone | telling_in_pairs(texts, labels, alone)
    texts = [t[common[t]] for t in texts]
    rng = np.random.default_rng(9)
    # The others start at zero: they learn from their telling partners alone.
    model.factors[alone] = rng.normal(0, 0.01, (int(alone.sum()), RANK))
    seen_w, seen_v, seen_b = np.full(SLOTS, 1e-2), np.full((SLOTS, RANK), 1e-2), 1.0
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            slots, sizes = np.concatenate([texts[i] for i in own]), np.array([len(texts[i]) for i in own])
            error = (model.scores(slots, sizes) - labels[own]) / len(own)
            text = np.repeat(np.arange(len(own)), sizes)
            slot, place = np.unique(slots, return_inverse=True)
            step = np.bincount(place, error[text], len(slot))
            seen_w[slot] += step**2
            pace = rate / np.sqrt(seen_w[slot])
            moved = model.weights[slot] - pace * step
            model.weights[slot] = alone[slot] * np.sign(moved) * np.maximum(0, np.abs(moved) - pace * sparsity)
            for k in range(RANK):
                value = model.factors[slots, k]
                step = np.bincount(place, error[text] * (np.bincount(text, value, len(own))[text] - value), len(slot))
                seen_v[slot, k] += step**2
                pace = rate / np.sqrt(seen_v[slot, k])
                moved = model.factors[slot, k] - pace * step
                model.factors[slot, k] = np.sign(moved) * np.maximum(0, np.abs(moved) - pace * sparsity)
            seen_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def _sparse(batches):
    def columns(labels, texts) -> dict:
        return {"toxic": labels, "slots": pa.array([text_features(t).tobytes() for t in texts.to_pylist()], pa.binary())}

    return batches_of(columns, batches)


def train(documents: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit the machine on at most ``sample`` rows of each class.

    ``usable`` tells which rows of ``labels(doc_id, toxic)`` may be learned
    from; of these the first by a hash of doc_id are taken. Only their
    feature slots reach the session, never texts. Without labels of both
    classes, every text scores the share of toxic labels.
    """
    small_batches(documents.sparkSession)
    marked = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [marked.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for value in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1]).distinct()), "doc_id").select("toxic", "text")
    found = sorted((r["slots"], r["toxic"]) for r in rows.mapInArrow(_sparse, "toxic int, slots binary").toLocalIterator())
    return fit([np.frombuffer(slots, np.int32) for slots, _ in found], np.array([toxic for _, toxic in found], float))


def toxicity(documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on) added.

    Whole texts are scored. Null and empty texts, and texts without letters,
    get the score of a text without features. Ids, labels and other columns
    never enter a score; columns of these two names are replaced.
    """
    small_batches(documents.sparkSession)
    used = np.flatnonzero((model.weights != 0) | (model.factors != 0).any(axis=1))
    shared = documents.sparkSession.sparkContext.broadcast((model.bias, used, model.weights[used], model.factors[used]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bias, used, weights, factors = shared.value
        own = FactorizationMachine(bias, np.zeros(SLOTS), np.zeros((SLOTS, RANK)))
        own.weights[used], own.factors[used] = weights, factors
        for texts in batches:
            found = [np.empty(0, np.int32), *map(text_features, texts)]
            yield pd.Series(own.scores(np.concatenate(found), np.array([len(f) for f in found[1:]], int)), dtype=float)

    scored = documents.withColumn("score", score(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
