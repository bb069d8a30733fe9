"""How much a text resembles a target collection, by cross-entropy difference.

Two models of word pairs share the vocabulary of all texts: one of the target texts, one of everything.
A text's score is its mean loss a word under the target model less that under the background model; the
lower, the more it is like the target.

Texts are worked on in chunks. Each chunk sends its distinct words and pairs, as hashes, to the ranges of
hashes where all chunks' counts are added up, and gets back how often the others have its own. So no task
needs the whole count table, and a common word costs each chunk one entry. Most words and pairs are in one
chunk alone; the zeros that they get back take hardly any space.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Letters, marks and digits in a row. Scripts written without spaces (Thai to Khmer, Chinese, Japanese) and
#: other visible characters give one word a character.
WORD = regex.compile(r"[^\W฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]+|\S")
CHUNK_WORDS = 3_000_000
RANGE_BYTES = 16 << 20
#: How strongly a model leans on single words where it has few pairs.
SMOOTHING = 5.0
#: The share of the target model's single words that follows the background, so that no word is impossible.
BACKGROUND_SHARE = 0.1
PAIR = np.uint64(0x9E3779B97F4A7C15)
PIECE = "chunk long, place long, grams binary, counts binary"


def packed(numbers: np.ndarray) -> bytes:
    """Compressed with all first bytes first, then all second bytes and so on."""
    return zstandard.compress(numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def numbered(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct hashes in order, and the places of each word and each pair in them. Hash 0 stands for any word."""
    pairs = vocabulary[words[:-1]] * PAIR + vocabulary[words[1:]]
    grams, places = np.unique(np.concatenate([np.zeros(1, np.uint64), vocabulary, pairs]), return_inverse=True)
    return grams, places[1 : len(vocabulary) + 1][words], places[len(vocabulary) + 1 :]


def counted(grams: int, singles: np.ndarray, pairs: np.ndarray, in_target: np.ndarray) -> np.ndarray:
    """How often a chunk has each word and pair: in all its texts, and in its target texts. Any word is first."""
    counts = np.zeros((grams, 2), np.int64)
    for k, some in enumerate((slice(None), in_target)):
        counts[:, k] = np.bincount(np.append(singles[1:][some], pairs[some]), minlength=grams)
        counts[0, k] = len(pairs[some])
    return counts


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def cross_entropy_difference(docs: DataFrame, is_target: Column, id_col: str = "doc_id", text_col: str = "text", n_bytes: int | None = None) -> DataFrame:
    """The id, ``target_loss``, ``background_loss`` (means a word) and ``difference`` of every row.

    Words count whatever their case; the end of a text counts as one. A target text is scored by the
    other target texts, so that it does not resemble the target just by being in it. Where ``is_target``
    is null, the text is background only. Null and blank texts get 0. ``n_bytes``, the size of all texts,
    saves a pass over ``docs`` where it is known.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
    n_ranges = 1 + (text_bytes(docs, text_col) if n_bytes is None else n_bytes) // RANGE_BYTES
    edges = np.array([(i << 64) // n_ranges for i in range(1, n_ranges)], np.uint64)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Ids, whether target, sizes, words by number and the words' hashes. Number 0 begins and ends each text."""
        ids, targets, texts, size, numbers = [], [], [], 0, {"": 0}
        for batch in batches:
            for own_id, text, target in zip(*(column.to_pylist() for column in batch.columns)):
                words = WORD.findall((text or "").lower())
                texts.append(np.array([0, *[numbers.setdefault(w, len(numbers)) for w in words]] if words else [], np.uint32))
                ids.append(own_id)
                targets.append(target)
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield ids, targets, texts, numbers
                    ids, targets, texts, size, numbers = [], [], [], 0, {"": 0}
        if ids:
            yield ids, targets, texts, numbers

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (ids, targets, texts, numbers) in enumerate(chunks(batches)):
            chunk = (TaskContext.get().partitionId() << 32) + i
            sizes, targets = np.array([len(t) for t in texts]), np.array(targets, bool)
            words = np.concatenate([*texts, np.zeros(1, np.uint32)])
            vocabulary = np.array([xxhash.xxh3_64_intdigest(w) for w in numbers], np.uint64)
            grams, singles, pairs = numbered(vocabulary, words)
            counts = counted(len(grams), singles, pairs, np.repeat(targets, sizes)).astype(np.uint32)
            kept = pickle.dumps((ids, targets, sizes, packed(words), packed(vocabulary)))
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "place": [-1 - chunk], "grams": [kept], "counts": [b""]})
            cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
            for place, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    steps = np.diff(grams[a:b], prepend=np.uint64(0))
                    yield pa.RecordBatch.from_pydict({"chunk": [chunk], "place": [place], "grams": [packed(steps)], "counts": [packed(counts[a:b])]})

    def add_up(table: pa.Table) -> pa.Table:
        """Each piece of a range with the counts of all other chunks instead of its own. What a chunk keeps passes unchanged."""
        if table["place"][0].as_py() < 0:
            return table
        grams = [np.cumsum(unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in table["grams"]]
        counts = np.concatenate([unpacked(x.as_py(), np.uint32).reshape(-1, 2) for x in table["counts"]]).astype(np.int64)
        cuts = np.cumsum([len(x) for x in grams])[:-1]
        _, places = np.unique(np.concatenate(grams), return_inverse=True)
        sums = np.stack([np.bincount(places, counts[:, k]) for k in (0, 1)], 1).astype(np.int64)
        answers = [packed(x) for x in np.split(sums[places] - counts, cuts)]
        return pa.table({"chunk": table["chunk"], "place": table["place"], "grams": pa.array([b""] * len(answers)), "counts": pa.array(answers)})

    def score(table: pa.Table) -> pa.Table:
        found = sorted(zip(*(table[name].to_pylist() for name in ("place", "grams", "counts"))), key=lambda x: x[0])
        ids, targets, sizes, words, vocabulary = pickle.loads(found[0][1])
        words = unpacked(words, np.uint32)
        grams, singles, pairs = numbered(unpacked(vocabulary, np.uint64), words)
        elsewhere = np.concatenate([unpacked(x[2], np.int64).reshape(-1, 2) for x in found[1:]])
        n, t = (elsewhere + counted(len(grams), singles, pairs, np.repeat(targets, sizes))).T
        doc = np.repeat(np.arange(len(sizes)), sizes)

        # A target text's own counts, taken from the target's: of each word, of the word before it, and of the pair.
        own = np.zeros((3, len(doc)), np.int64)
        some = np.repeat(targets, sizes)
        for k, grams in ((0, singles[1:]), (1, singles[:-1]), (2, pairs)):
            _, places, times = np.unique(doc[some] * len(n) + grams[some], return_inverse=True, return_counts=True)
            own[k, some] = times[places]
        others = t[0] - np.where(targets, sizes, 0)[doc]

        word = n[singles[1:]] / n[0]
        background = (n[pairs] + SMOOTHING * word) / (n[singles[:-1]] + SMOOTHING)
        share = np.where(others > 0, BACKGROUND_SHARE, 1.0)
        word = share * word + (1 - share) * (t[singles[1:]] - own[0]) / np.maximum(others, 1)
        target = (t[pairs] - own[2] + SMOOTHING * word) / (t[singles[:-1]] - own[1] + SMOOTHING)
        means = [np.bincount(doc, -np.log(chance), len(sizes)) / np.maximum(sizes, 1) for chance in (target, background)]
        return pa.table([pa.array(ids, id_type), *map(pa.array, means), pa.array(means[0] - means[1])], [id_col, "target_loss", "background_loss", "difference"])

    id_type = to_arrow_type(rows.schema["id"].dataType)
    summed = rows.mapInArrow(pieces, PIECE).groupBy("place").applyInArrow(add_up, PIECE)
    result = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, target_loss double, background_loss double, difference double"
    return summed.groupBy("chunk").applyInArrow(score, result)
