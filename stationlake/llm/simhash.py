"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

A fingerprint is 64 bits, one vote of all word shingles per bit. Two fingerprints are linked when
they differ in at most three bits. To find such pairs without comparing all of them:

* The 64 bits are cut into four blocks. Three differing bits leave at least one block untouched, and
  the other 48 bits, cut in halves, have a half with at most one differing bit.
* 23 bits of a half are decoded with the binary Golay code. Its balls of radius 3 fill the space, so
  two words that differ in one bit always lie within distance 4 of a common codeword. Each half
  gives the one or six codewords that near.
* An untouched block with a near codeword is a key; fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.components import connected_components
from stationlake.session import checkpoint_root

MAX_BITS = 3
HASH_SEED = 42
#: Members of one key that are compared in one place; larger groups are compared part by part.
GROUP_ROWS = 20_000
#: Shingles hashed at a time, which bounds the memory for a very long text.
SHINGLE_ROWS = 65_536

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b110001110101


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLE_ROWS):
        spans = zip(starts[at : at + SHINGLE_ROWS].tolist(), ends[at : at + SHINGLE_ROWS].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = 5) -> Column:
    """A text column's fingerprints, as longs with the same bits. Null and blank texts give 0."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(x.as_py(), shingle_words) for x in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(text)


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and for each remainder the error patterns of weight 0 to 4."""
    remainders = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        remainders = np.where(remainders >> bit & 1, remainders ^ (GOLAY_POLYNOMIAL << (bit - 11)), remainders)
    errors = np.array([sum(1 << b for b in c) for n in range(5) for c in combinations(range(23), n)], dtype=np.int64)
    syndromes = (errors & 2047) ^ remainders[errors >> 11]
    order = np.argsort(syndromes, kind="stable")
    errors, syndromes = errors[order], syndromes[order]
    patterns = np.full((2048, 6), -1, dtype=np.int64)
    patterns[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = errors
    return remainders, patterns


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 23-bit words, the row numbers and codewords within distance 4, one or six a word."""
    remainders, patterns = golay_tables()
    errors = patterns[(words & 2047) ^ remainders[words >> 11]]
    rows, column = np.nonzero(errors >= 0)
    return rows, words[rows] ^ errors[rows, column]


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys; fingerprints that differ in at most three bits share at least one key."""
    blocks = [(prints >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    found = []
    for exact in range(4):
        a, b, c = (blocks[i] for i in range(4) if i != exact)
        rest = a | b << 16 | c << 32
        for half in range(2):
            rows, codewords = near_codewords(rest >> 24 * half & 0x7FFFFF)
            found.append((rows, (2 * exact + half) << 39 | blocks[exact][rows] << 23 | codewords))
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        rows, keys = candidate_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], names=["key", "print"])


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what pairs within ``max_bits`` connect, at most one a fingerprint."""
    links, queue, rest = [], [prints[0]], prints[1:]
    while rest.size:
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        one = queue.pop()
        near = np.bitwise_count(rest ^ one) <= max_bits
        if near.any():
            links.append((np.full(near.sum(), one), rest[near]))
            queue.extend(rest[near])
            rest = rest[~near]
    return links


def _linked(max_bits: int):
    """Links within each run of equal (key, low, high), for rows sorted by these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
            rows = rows if kept is None else np.concatenate([kept, rows], axis=1)
            edges = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(0)) + 1
            last = edges[-1] if edges.size else 0
            kept = rows[:, last:]
            yield from links(rows[3, :last], np.concatenate(([0], edges)))
        if kept is not None:
            yield from links(kept[3], np.array([0, kept.shape[1]]))

    def links(prints: np.ndarray, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        prints, sizes = prints.view(np.uint64), np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        found = [(prints[near], prints[near + 1])]
        for at, size in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found += spanning_links(prints[at : at + size], max_bits)
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` has one long column of distinct fingerprints. A dense group gives about one link a
    member and key, not all its pairs; its connectivity is complete.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"fingerprints can be linked at 0 to {MAX_BITS} differing bits")
    sized = F.count("*").over(Window.partitionBy("key"))
    shared = prints.mapInArrow(_keyed, "key long, print long").withColumn("members", sized).where("members > 1")
    parts = F.ceil(F.col("members") / GROUP_ROWS)
    compared = (
        shared.withColumn("part", F.pmod(F.xxhash64("print"), parts))
        .withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("key", F.least("part", "against").alias("low"), F.greatest("part", "against").alias("high"), "print")
    )
    groups = compared.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return groups.mapInArrow(_linked(max_bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest document id reachable over links, the document's own included.
    Null, empty and blank texts have fingerprint 0, which links like any other. Repeated rows are
    returned as often as they come; an empty table gives no rows; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    ids = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("print")).checkpoint()
    distinct = ids.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(linked_fingerprints(distinct.select("print"), max_bits))
    members = distinct.join(roots, distinct.print == roots.node, "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = members.join(groups, "root").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return ids.join(labelled, "print").select("doc_id", digits.alias("fingerprint"), "component_id")
