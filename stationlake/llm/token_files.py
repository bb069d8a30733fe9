"""Token ids of a corpus in binary files that compress by byte planes.

Texts are encoded in ascending id order and written as one run of ids, cut into files. A file holds
chunks of a fixed number of ids. The first bytes of all ids in a chunk are stored together, then the
second bytes, and so on; each such plane is compressed with zstandard on its own. Since most high
bytes are alike, the planes are far smaller than the ids.

File layout, all numbers little-endian::

    planes of chunk 0, planes of chunk 1, ...
    index, zstandard: per chunk its ids and the size of each plane; per text its id and its ids
    sizes: index, chunks, texts (3 x uint64), then the mark "IDPLANE1"

Files are written and read through ``pyarrow.fs``, so the folder can be on any store that it knows.
A file gets a new name at each attempt to write it, and only files of attempts that succeeded are in
the returned list, so repeated tasks do no harm.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlake.llm.byte_bpe import byte_characters
from stationlake.session import checkpoint_root

CHUNK_IDS = 1 << 18
MARK = b"IDPLANE1"
PLANES = 4
#: Words remembered by a worker with their ids, and the longest that is worth it.
CACHED_WORDS = 1_000_000
CACHED_CHARS = 48
#: Bytes of ids handed to Spark at a time when files are read.
BATCH_BYTES = 8 << 20
#: Stands for a null text id in a file.
NO_ID = -(1 << 63)

WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: White space to str.split() that Unicode does not count as such.
SEPARATORS = "\x1c\x1d\x1e\x1f"
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordIds(dict):
    """Packed ids by word, encoded when first asked for.

    Fit for tokenizers that drop white space and encode the words between it one by one, and that cut
    between letters and punctuation. The constructor tries this out and refuses others.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.bytes = {b: c for b, c in byte_characters().items() if chr(b) != c}
        probe = "One word, it's éa 12 THE %%.\n"
        if b"".join(map(self.__getitem__, probe.split())) != self.whole(probe):
            raise ValueError("this tokenizer does not encode each word on its own")

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def merged(self, letters: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        # Normalising can split a last letter into a letter and a mark, which belongs to the punctuation after it.
        if stem != word and (last := stem[-1:]).isalpha() and (last.isascii() or self.tokenizer.normalizer.normalize_str(stem)[-1:].isalpha()):
            packed = self[stem] + self[word[len(stem) :]]
        elif word.isascii() and word.isalpha():
            packed = self.merged(word.lower())
        elif (plain := self.tokenizer.normalizer.normalize_str(word)).isalpha():
            packed = self.merged(plain.encode().decode("latin-1").translate(self.bytes))
        else:
            packed = self.whole(word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        words = WHITE_SPACE.split(text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


class PlaneWriter:
    """Writes one file; texts must be added in order, and ``close`` called last."""

    def __init__(self, sink):
        self.sink, self.rest, self.chunks, self.texts = sink, bytearray(), [], []
        self.pack = zstandard.ZstdCompressor(level=1).compress

    def add(self, text_id: int, ids: bytes) -> None:
        self.texts.append((text_id, len(ids) // 4))
        self.rest += ids
        size = 4 * CHUNK_IDS
        whole = len(self.rest) // size * size
        for at in range(0, whole, size):
            self._chunk(self.rest[at : at + size])
        del self.rest[:whole]

    def _chunk(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, PLANES).T
        packed = [self.pack(np.ascontiguousarray(plane)) for plane in planes]
        for plane in packed:
            self.sink.write(plane)
        self.chunks.append((len(ids) // 4, *map(len, packed)))

    def close(self) -> None:
        if self.rest:
            self._chunk(bytes(self.rest))
        index = self.pack(np.array(self.chunks, "<u8").tobytes() + np.array(self.texts, "<i8").tobytes())
        self.sink.write(index + np.array([len(index), len(self.chunks), len(self.texts)], "<u8").tobytes() + MARK)
        self.sink.close()


def read_planes(source) -> Iterator[tuple[int, bytes]]:
    """Each text's id and packed ids, from an open file."""
    unpack = zstandard.ZstdDecompressor().decompress
    size = source.size()
    tail = source.read_at(32, size - 32)
    if tail[24:] != MARK:
        raise ValueError("not a token file, or cut short")
    length, chunks, texts = np.frombuffer(tail[:24], "<u8").tolist()
    index = unpack(source.read_at(length, size - 32 - length)) if chunks or texts else b""
    table = np.frombuffer(index, "<u8", chunks * (1 + PLANES)).reshape(-1, 1 + PLANES).tolist()
    rest, at = bytearray(), 0
    source.seek(0)
    for text_id, n in np.frombuffer(index, "<i8", 2 * texts, 8 * chunks * (1 + PLANES)).reshape(-1, 2).tolist():
        while len(rest) - at < 4 * n:
            ids, *sizes = table.pop(0)
            planes = [np.frombuffer(unpack(source.read(x), max_output_size=ids), np.uint8) for x in sizes]
            del rest[:at]
            at = 0
            rest += np.stack(planes, axis=1).tobytes()
        yield text_id, bytes(rest[at : at + 4 * n])
        at += 4 * n


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts and write them under ``folder``: ``path, start, n_ids, n_texts`` per file.

    ``tokenizer`` is the tokenizer's JSON definition. Each text's ids are followed by ``end_id``; a
    null text has only that. Texts with a null id come first. ``start`` counts the ids in all files before. Texts with equal ids keep
    together, in any order. An empty table writes no file.
    """
    checkpoint_root(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, writer = _word_ids(tokenizer), np.array([end_id], "<u4").tobytes(), None
        for batch in batches:
            for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    first, n, path = text_id, 0, f"{folder}/{uuid.uuid4().hex}.ids"
                    store, inner = pa.fs.FileSystem.from_uri(path)
                    store.create_dir(inner.rpartition("/")[0], recursive=True)
                    writer = PlaneWriter(store.open_output_stream(inner))
                ids = words.encode(text.as_py()) + end
                writer.add(text_id, ids)
                n += len(ids) // 4
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "first_id": first, "n_ids": n, "n_texts": len(writer.texts)}])

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(write, "path string, first_id long, n_ids long, n_texts long").checkpoint()
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids", "n_texts")


def read_token_files(files: DataFrame) -> DataFrame:
    """The texts in the files listed by ``write_token_files``: ``doc_id, start, ids``.

    ``ids`` are packed little-endian unsigned 32-bit integers; ``start`` counts those of all texts before.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, inner = pa.fs.FileSystem.from_uri(row["path"])
            rows, size, start = [], 0, row["start"]
            with store.open_input_file(inner) as source:
                for text_id, ids in read_planes(source):
                    rows.append((None if text_id == NO_ID else text_id, start, ids))
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size >= BATCH_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
            if rows:
                yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["doc_id", "start", "ids"])

    each = files.select("path", "start").repartition(max(files.count(), 1))  # a file a task, however short the list
    return each.mapInArrow(read, "doc_id long, start long, ids binary")


def tokenizer_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON file, read through Spark."""
    return spark.read.text(path, wholetext=True).first()[0]
