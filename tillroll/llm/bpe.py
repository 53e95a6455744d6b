"""Byte-pair encoding as a streaming transducer, and its decoder.

A merge list is applied to a stream of symbols. Whether two neighbours end up
in one token depends only on a bounded number of symbols to their right, which
:func:`lookahead` computes from the merge list. So the encoder merges a window
of fixed size, gives out the tokens whose ends lie that far from the window's
end, and moves on: memory stays constant for a run of any length. The decoder
turns token ids back into text piece by piece.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import small_batches

#: White space by the Unicode property, which leaves out U+001C to U+001F.
SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Distinct words whose tokens a worker remembers in a task, the first ones
#: and so the frequent ones; long ones are not kept.
MEMORY, LONG_WORD = 300_000, 200
#: Output bytes after which a batch is sent on.
BATCH_BYTES = 8 << 20
#: Sorts after every merge.
NONE = (1 << 62, 0)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level BPE:
    itself where printable, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def lookahead(merges: list[tuple[int, int, int]]) -> int:
    """Symbols to the right of a boundary that can decide whether it closes.

    ``merges`` holds ``(left, right, merged)`` ids by priority. A merge waits
    for its right part to be whole. Only an earlier merge that takes an end of
    this part to its own right can prevent that, and it waits for its right
    part in turn. Priorities fall along such a chain, so its longest reach is
    found in one pass over the list.
    """
    size: dict[int, int] = {}
    made: dict[int, tuple[int, int]] = {}
    ranks: dict[int, list[int]] = {}
    reach: dict[int, list[int]] = {}
    longest = 1
    for rank, (left, right, merged) in enumerate(merges):
        further, end, until = 0, right, rank
        while True:
            n = bisect_left(ranks.get(end, []), until)
            if n:
                further = max(further, reach[end][n - 1])
            if end not in made:
                break
            until, end = made[end]
        own = size.get(right, 1) + further
        longest = max(longest, own)
        ranks.setdefault(left, []).append(rank)
        reach.setdefault(left, []).append(max(own, reach[left][-1] if reach.get(left) else 0))
        size[merged] = size.get(left, 1) + size.get(right, 1)
        made.setdefault(merged, (rank, right))
    return longest


class Transducer:
    """Encoder and decoder of one tokenizer file with byte-level symbols and a
    word-end suffix."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.merges = {(a, b): (rank, merged) for rank, (a, b, merged) in reversed(list(enumerate(merges)))}
        self.inner = [vocab[s] for s in byte_symbols()]
        self.final = [vocab[s + suffix] for s in byte_symbols()]
        self.size = {i: 1 for i in vocab.values()}
        for a, b, merged in merges:
            self.size[merged] = self.size[a] + self.size[b]
        self.lookahead = lookahead(merges)
        self.window = 2 * (self.lookahead + max(self.size.values()))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        names = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.pieces = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merge list to a short run: best priority first, then left."""
        tokens, rank = list(symbols), self.merges.get
        found = [rank(pair, NONE) for pair in zip(tokens, tokens[1:])]
        while found:
            best = min(found)
            if best is NONE:
                break
            at = found.index(best)
            tokens[at : at + 2] = [best[1]]
            del found[at]
            if at:
                found[at - 1] = rank((tokens[at - 1], best[1]), NONE)
            if at < len(found):
                found[at] = rank((best[1], tokens[at + 1]), NONE)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a run of any length, each given out once it is stable."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) == self.window:
                done = 0
                for token in self.merge(held):
                    if done + self.size[token] + self.lookahead > len(held):
                        break
                    done += self.size[token]
                    yield token
                held = held[done:]
        yield from self.merge(held)

    def _remember(self, chunk: str, ids: bytes) -> bytes:
        if len(chunk) <= LONG_WORD and len(self.known) < MEMORY:
            self.known[chunk] = ids
        return ids

    def _word(self, word: str) -> bytes:
        data = word.encode()
        if len(data) < self.window:
            tokens = self.merge([self.inner[b] for b in data[:-1]] + [self.final[data[-1]]])
        else:
            tokens = self.stream(self.final[b] if i == len(data) - 1 else self.inner[b] for i, b in enumerate(data))
        return self._remember(word, np.fromiter(tokens, "<u4").tobytes())

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a run without white space, as little-endian 32-bit numbers."""
        # Lower case goes by single characters: a sigma that ends a word is no exception.
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        words = self.words.findall(text)
        ids = b"".join([self.known.get(w) or self._word(w) for w in words])
        return ids if words == [chunk] else self._remember(chunk, ids)

    def _plain(self, text: str) -> bytes:
        chunks = SPACE.split(text) if any(c in text for c in SEPARATORS) else text.split()
        known = self.known
        return b"".join([known.get(c) or self._chunk(c) for c in chunks])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, packed as little-endian 32-bit numbers."""
        if not any(s in text for s in self.special):
            return self._plain(text)
        parts = self.marks.split(text)
        return b"".join(int(self.special[p]).to_bytes(4, "little") if i % 2 else self._plain(p) for i, p in enumerate(parts))

    def decode(self, ids: bytes, block: int = 1 << 16) -> str:
        """Text of the ids: their pieces with a blank between, as tokenizers
        without a decoder of their own give it. Bytes become text a block at a
        time; a character cut between two blocks waits for the next."""
        numbers, state, parts = np.frombuffer(ids, "<u4"), codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(numbers), block):
            joined = b" ".join([self.pieces[i] for i in numbers[at : at + block].tolist()])
            parts.append(state.decode(b" " + joined if at else joined))
        return "".join(parts) + state.decode(b"", True)


@lru_cache(maxsize=2)
def _ready(definition: str) -> Transducer:
    """One transducer a worker; it keeps its memory of words between tasks."""
    return Transducer(definition)


def _encode(shared, decode: bool):
    def run(batches):
        own = _ready(shared.value)
        if len(own.known) >= MEMORY:  # another task may hold another language
            own.known.clear()
        for batch in batches:
            ids, texts = batch.columns
            rows, held, at = [], 0, 0
            for row in range(batch.num_rows):
                tokens = own.encode(texts[row].as_py() or "")
                rows.append((len(tokens) // 4, tokens, own.decode(tokens) if decode else None))
                held += 3 * len(tokens)
                if held > BATCH_BYTES or row == batch.num_rows - 1:
                    count, packed, decoded = zip(*rows)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": ids.slice(at, len(rows)), "n_tokens": pa.array(count, pa.int64()), "ids": pa.array(packed, pa.binary()), "decoded": pa.array(decoded, pa.string())})
                    rows, held, at = [], 0, row + 1

    return run


def encode_texts(documents: DataFrame, tokenizer_file: str, decode: bool = True) -> DataFrame:
    """Encode every whole text and, unless told not to, decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit numbers)
    and ``decoded``. Null texts count as empty and have no tokens. Special
    tokens in a text become their ids. Rows that repeat are encoded each; other
    columns are not read. An empty table gives an empty result.

    The file is read here and sent to the executors; it holds a fixed
    vocabulary.
    """
    small_batches(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(_encode(shared, decode), "doc_id long, n_tokens long, ids binary, decoded string")
