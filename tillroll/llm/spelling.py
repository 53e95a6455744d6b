"""Spelling variants: words one edit apart, grouped under the commonest form.

Two words one edit apart agree in their first or in their second half. So the
vocabulary is dealt by halves, and only the other halves are compared. These
lie in a sorted list, cut into ranges by what neighbours have in common. Each
word carries one banded row of the edit matrix per range: all words of a range
share its prefix and so reuse the row, and a range whose prefix is already more
than one edit away is skipped whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Scratch, small_batches

RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
LETTERS, TIMES = 5, 3
#: A form is at least this many times as common as its variant.
COMMONER = 2
#: Words of one half that meet in one task, and characters compared at once.
BLOCK, CHUNK = 32768, 1 << 19


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, words, counts = [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            # Lower-casing bytes changes A to Z only.
            found = Counter(RUN.findall((text or "").encode("utf-8", "replace").lower().decode()))
            ids.append(len(found))
            words.extend(found)
            counts.extend(found.values())
        rows = np.repeat(np.arange(batch.num_rows), ids)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).take(pa.array(rows)), "word": pa.array(words, pa.string()), "n": pa.array(counts, pa.int64())})


def document_words(documents: DataFrame) -> DataFrame:
    """``(doc_id, word, n)``: how often each document holds each word.

    Words are runs of Latin letters of the whole text, A-Z lower-cased. Null
    and empty texts have none. Other columns are not read.
    """
    small_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_words, "doc_id long, word string, n long")


def one_edit_apart(cells: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of texts of one cell that differ by exactly one
    inserted, deleted or replaced character.

    ``cells`` numbers the cells in ascending order; the texts of a cell differ
    and are sorted.
    """
    count, sizes = len(texts), np.array([len(t) for t in texts])
    # One empty column before the letters and two after them.
    codes = np.zeros((count, sizes.max(initial=0) + 3), np.uint32)
    place = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
    codes[np.repeat(np.arange(count), sizes), place + 1] = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    common = np.full(count, -1)  # letters shared with the text before
    common[1:] = np.where(cells[1:] == cells[:-1], (codes[1:] != codes[:-1]).argmax(axis=1) - 1, -1)

    word = np.arange(count)
    first, last = np.searchsorted(cells, cells), np.searchsorted(cells, cells, "right")
    # Edits between the range's prefix and the word's, one letter shorter, as
    # long, and one letter longer.
    short, even, long = (np.full(count, edits, np.int8) for edits in (2, 0, 1))
    found = [(word[:0], word[:0])]
    for depth in range(codes.shape[1]):
        if not len(word):
            break
        starts = np.append(np.flatnonzero(common <= depth), count)
        low, high = np.searchsorted(starts, first), np.searchsorted(starts, last)
        of = np.repeat(np.arange(len(word)), high - low)
        part = np.arange(len(of)) - np.repeat((high - low).cumsum() - (high - low), high - low) + low[of]
        # Only later texts: a pair is found from its first text.
        later = starts[part + 1] > word[of] + 1
        of, part = of[later], part[later]
        word, first, last, short, even, long = word[of], starts[part], starts[part + 1], short[of], even[of], long[of]
        letter = codes[first, depth + 1]

        whole = (letter == 0) & (first > word)
        edits = np.choose(np.clip(sizes[word] - depth, -2, 2) + 2, [np.int8(2), short, even, long, np.int8(2)])
        near = whole & (edits == 1)
        found.append((word[near], first[near]))

        short_ = np.minimum(short + (codes[word, depth] != letter), even + 1)
        even_ = np.minimum(np.minimum(even + (codes[word, depth + 1] != letter), long + 1), short_ + 1)
        long_ = np.minimum(long + (codes[word, depth + 2] != letter), even_ + 1)
        goes_on = (letter != 0) & (np.minimum(np.minimum(short_, even_), long_) <= 1)
        word, first, last, short, even, long = (x[goes_on] for x in (word, first, last, short_, even_, long_))
    return tuple(np.concatenate(side) for side in zip(*found))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of sorted entries, each pair in both directions."""
    cells = rows["cell"].ne(rows["cell"].shift()).cumsum().to_numpy()
    a, b = one_edit_apart(cells, rows["rest"].tolist())
    words, side, size, shared = (rows[c].to_numpy() for c in ("word", "side", "size", "shared"))
    # Other cells find pairs of one block, of longer words, and of equal first halves.
    own = (rows["alone"].to_numpy()[a] | (side[a] != side[b])) & np.array([min(len(words[i]), len(words[j])) == size[i] for i, j in zip(a, b)], bool)
    own &= np.array([not shared[i] or words[i][: shared[i]] != words[j][: shared[i]] for i, j in zip(a, b)], bool)
    a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
    return pd.DataFrame({"word": words[a], "near": words[b], "near_n": rows["n"].to_numpy()[b]})


def _scan(batches: Iterator[pd.DataFrame], chunk: int) -> Iterator[pd.DataFrame]:
    """Compare whole cells, as many at once as hold ``chunk`` characters."""
    held, letters = [], 0
    for batch in batches:
        held.append(batch)
        letters += int(batch["rest"].str.len().max()) * len(batch)
        if letters > chunk:
            rows = pd.concat(held, ignore_index=True)
            ended = rows["cell"] != rows["cell"].iloc[-1]
            if ended.any():
                yield _compare(rows[ended].reset_index(drop=True))
                rows = rows[~ended]
            held, letters = [rows], int(rows["rest"].str.len().max()) * len(rows)
    if held:
        yield _compare(pd.concat(held, ignore_index=True))


def near_words(scratch: Scratch, words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``words(word, n)`` one edit
    apart, in both directions. Words must differ."""
    length, back = F.length("word"), F.reverse("word")
    entries = []
    for longer in (0, 1):  # the word is the shorter or the longer of a pair
        size = length - longer
        half = F.floor(size / 2).cast("int")
        for mark, text, known, shared in (("<", F.col("word"), half, F.lit(0)), (">", back, size - half, half)):
            key = F.concat(size.cast("string"), F.lit(mark), F.substring(text, F.lit(1), known))
            entries.append(F.struct(key.alias("key"), F.substring(text, known + 1, length).alias("rest"), size.alias("size"), shared.alias("shared")))
    dealt = scratch.keep(words.select("word", "n", F.explode(F.array(*entries)).alias("e")).select("word", "n", "e.*"))
    crowded = dealt.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    placed = dealt.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("side", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("side", "other").cast("string"), F.greatest("side", "other").cast("string")
    cells = placed.select(F.concat_ws(" ", "key", low, high).alias("cell"), "rest", "word", "n", "size", "shared", "side", (F.col("side") == F.col("other")).alias("alone"))
    chunk = CHUNK
    return cells.repartition("cell").sortWithinPartitions("cell", "rest").mapInPandas(lambda batches: _scan(batches, chunk), "word string, near string, near_n long")


def spelling_variants(words: DataFrame, letters: int = LETTERS, times: int = TIMES) -> DataFrame:
    """Groups the words of ``words(word, n)`` by spelling.

    Counts of a repeated word add up; words with fewer than ``letters`` letters
    or ``times`` occurrences, and nulls, are left out. Two words are near if one
    inserted, deleted or replaced letter turns one into the other. A word's form
    is its commonest near word (ties: the first in code-point order), if that is
    at least twice as common. Returns ``word``, ``form`` (or null), ``root``
    (where following the forms ends; the word itself without a form), ``n``,
    ``n_near`` (near words) and ``form_n``. An empty table gives an empty result.
    """
    scratch = Scratch(words.sparkSession)
    known = words.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= times)
    known = scratch.keep(known)
    best = near_words(scratch, known).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    )
    is_form = F.col("best.near_n") >= COMMONER * F.col("n")
    forms = scratch.keep(known.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near_n")).alias("form_n")
    ))
    # Each pass doubles how far the pointers reach. Counts at least double from
    # a word to its form, so a few passes do.
    ends = scratch.keep(forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not ends.where("moved").isEmpty():
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = scratch.keep(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return forms.join(ends.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
