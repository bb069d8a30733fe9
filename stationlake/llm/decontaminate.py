"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

A document is matched where it holds any window of so many consecutive words of a benchmark item. A
document that holds a window holds all its shingles, so looking for one of them is enough:

* All documents are counted once for how often each benchmark shingle occurs in them.
* Each window is filed under its rarest shingle.
* A document's shingles are joined with these. The shingle's place in the window says where the
  window would begin and end; places outside the document are dropped.
* What is left is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: Benchmark text held by a task at a time. A larger benchmark is matched block by block.
BLOCK_CHARS = 8_000_000
#: Bytes split, words joined and places compared at a time.
SPLIT_BYTES = 1 << 20
JOIN_WORDS = 1 << 19
COMPARED = 1 << 17

#: Words are runs of ASCII digits, ASCII letters and anything beyond ASCII; letters A-Z become a-z.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """A text's words, in lists of bounded size."""
    data = (text or "").encode().translate(WORD_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + SPLIT_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def numbered(text: str | None, numbers: dict[bytes, int]) -> np.ndarray:
    """The numbers of a text's words; 0 for words not in ``numbers``."""
    parts = [np.fromiter(map(numbers.get, words, repeat(0)), np.int32, len(words)) for words in split_words(text)]
    return np.concatenate([np.zeros(0, np.int32), *parts])


def shingle_hashes(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the shingles made of known words only."""
    size = max(len(words) - length + 1, 0)
    known = np.ones(size, bool)
    for i in range(length):
        known &= words[i : i + size] > 0
    places = np.flatnonzero(known)
    hashes = np.full(len(places), length, np.uint64)
    for i in range(length):
        hashes = (hashes ^ words[places + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return places, hashes


@dataclass(frozen=True)
class Windows:
    """The distinct windows of one block of items, and the shingles to find them by."""

    numbers: dict[bytes, int]
    words: list[np.ndarray]
    items: list[list[str]]  # ids of the items that hold the window
    shingles: np.ndarray  # hashes, ascending
    lengths: tuple[int, ...]  # of shingles, in words

    @classmethod
    def of(cls, rows: Iterable[tuple[str | None, str | None]], window_words: int) -> Windows:
        numbers: dict[bytes, int] = {}
        found: dict[bytes, set] = {}
        for item, text in rows:
            for words in split_words(text):
                for word in words:
                    numbers.setdefault(word, len(numbers) + 1)
            ids = numbered(text, numbers)
            size = min(window_words, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                found.setdefault(ids[at : at + size].tobytes(), set()).add(item)
        words = [np.frombuffer(x, np.int32) for x in found]
        lengths = tuple(sorted({min(SHINGLE_WORDS, len(w)) for w in words}))
        hashes = [shingle_hashes(w, min(SHINGLE_WORDS, len(w)))[1] for w in words]
        shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        return cls(numbers, words, [sorted(x for x in i if x is not None) for i in found.values()], shingles, lengths)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and numbers of the benchmark shingles among ``words``."""
        found = []
        for length in self.lengths:
            places, hashes = shingle_hashes(words, length)
            at = np.minimum(np.searchsorted(self.shingles, hashes), len(self.shingles) - 1)
            same = self.shingles[at] == hashes
            found.append((places[same], at[same]))
        return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


@dataclass(frozen=True)
class Prefixes:
    """Windows by their rarest shingle: those of shingle s are ``order[first[s]:first[s + 1]]``."""

    order: np.ndarray
    first: np.ndarray
    offsets: np.ndarray  # the shingle's place in each window
    sizes: np.ndarray
    padded: np.ndarray  # the windows' words, one window a row

    @classmethod
    def of(cls, windows: Windows, counts: np.ndarray) -> Prefixes:
        rarest, offsets = [], []
        for words in windows.words:
            at = np.searchsorted(windows.shingles, shingle_hashes(words, min(SHINGLE_WORDS, len(words)))[1])
            offsets.append(int(np.argmin(counts[at])))
            rarest.append(int(at[offsets[-1]]))
        sizes = np.array([len(w) for w in windows.words], np.int64)
        padded = np.zeros((len(sizes), max(sizes, default=0)), np.int32)
        for row, words in zip(padded, windows.words):
            row[: len(words)] = words
        order = np.argsort(np.array(rarest, np.int64), kind="stable")
        first = np.searchsorted(np.array(rarest, np.int64)[order], np.arange(len(windows.shingles) + 1))
        return cls(order, first, np.array(offsets, np.int64), sizes, padded)


def _joined(texts: pa.Array, numbers: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers of several texts in a row, each ended by a 0, and where each begins; last the end."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        parts.append(np.append(numbered(text.as_py(), numbers), np.int32(0)))
        size += len(parts[-1])
        if size >= JOIN_WORDS or i == len(texts) - 1:
            yield np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            parts, size = [], 0


def _shingle_counts(docs: DataFrame, windows: Windows) -> np.ndarray:
    """How often each benchmark shingle occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(windows.shingles), np.int64)
        for batch in batches:
            for words, _ in _joined(batch.column(0), windows.numbers):
                counts += np.bincount(windows.occurrences(words)[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["shingle", "n"])

    counts = np.zeros(len(windows.shingles), np.int64)
    if len(counts):
        found = docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
        counts[found["shingle"].to_numpy()] = found["n"].to_numpy()
    return counts


def _matches(words: np.ndarray, begins: np.ndarray, windows: Windows, prefixes: Prefixes) -> tuple[np.ndarray, np.ndarray]:
    """Places and numbers of all windows among ``words``."""
    places, shingles = windows.occurrences(words)
    filed = prefixes.first[shingles + 1] - prefixes.first[shingles]
    places, shingles, filed = places[filed > 0], shingles[filed > 0], filed[filed > 0]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    cuts = np.flatnonzero(np.diff(np.cumsum(filed) // COMPARED)) + 1
    for p, s, n in zip(*(np.split(x, cuts) for x in (places, shingles, filed))):
        steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        window = prefixes.order[np.repeat(prefixes.first[s], n) + steps]
        at, p = np.repeat(p, n) - prefixes.offsets[window], np.repeat(p, n)
        text = np.searchsorted(begins, p, side="right") - 1
        fits = (at >= begins[text]) & (at + prefixes.sizes[window] < begins[text + 1])
        at, window = at[fits], window[fits]
        for i in range(prefixes.padded.shape[1]):
            same = (i >= prefixes.sizes[window]) | (words[np.minimum(at + i, len(words) - 1)] == prefixes.padded[window, i])
            at, window = at[same], window[same]
        found.append((at, window))
    return tuple(np.concatenate(side) for side in zip(*found))


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[new], ends[np.append(new[1:] - 1, len(ends) - 1)])]


FOUND = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"
FOUND_TYPE = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


def _found_in(text: Column, windows: Windows, prefixes: Prefixes) -> Column:
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for words, begins in _joined(texts, windows.numbers):
            at, window = _matches(words, begins, windows, prefixes)
            owner = np.searchsorted(begins, at, side="right") - 1
            new = [{"n_words": int(n) - 1, "spans": [], "items": []} for n in np.diff(begins)]
            for i in np.unique(owner).tolist():
                own = owner == i
                start = at[own] - begins[i]
                new[i]["spans"] = _merged(start, start + prefixes.sizes[window[own]])
                new[i]["items"] = sorted({x for w in np.unique(window[own]).tolist() for x in windows.items[w]})
            rows += new
        return pa.array(rows, FOUND_TYPE)

    return find(text)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> Column:
    """A column for ``docs``: ``n_words``, ``n_hit`` (words inside a matched window) and ``item_ids``.

    An item shorter than a window counts as one window; an item without words matches nothing. Null
    and empty texts have no words. Item ids are returned as text, each once; an item without an id
    marks words but is not listed. Repeated rows count each for itself. All of ``docs`` is read once
    for the shingle counts when this is called, and once when the column is evaluated.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    texts = docs.select(F.col(text_col).alias("text"))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = Windows.of(rows, window_words)
        found.append(_found_in(F.col(text_col), windows, Prefixes.of(windows, _shingle_counts(texts, windows))))
    spans = F.array_sort(F.flatten(F.array(*(x["spans"] for x in found))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0).cast("long"))
        return F.struct((seen["hit"] + new).alias("hit"), F.greatest(seen["end"], span["end"]).alias("end"))

    ids = F.array_sort(F.array_distinct(F.flatten(F.array(*(x["items"] for x in found)))))
    hit = F.aggregate(spans, start, add, lambda x: x["hit"])
    return F.struct(found[0]["n_words"].alias("n_words"), hit.alias("n_hit"), ids.alias("item_ids"))


def is_contaminated(overlap: Column) -> Column:
    """Whether matched words make up at least a twentieth of the text."""
    return (overlap["n_hit"] > 0) & (20 * overlap["n_hit"] >= overlap["n_words"])
