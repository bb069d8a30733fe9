"""The text operators applied to a folder of tables, with the settings used in production.

Each function takes the session and the folder that holds ``documents``, ``benchmark``, ``labels``,
``embeddings`` and ``pages`` as Parquet, and returns one row per document or query with digests of the
operator's results, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import (
    byte_bpe, decontaminate, domain_scores, fill_in_middle, metric_tree, page_language, quality, shards, simhash, token_files,
)
from stationlake.llm import personal_data as pii
from stationlake.session import scratch_folder

NEAR_DUPLICATE_SHINGLE = 3
GOOD_QUALITY = 0.3
#: How texts are cut for the rank vocabularies in the tokenizer folder.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 2
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Labelled ids that are sent to every executor at most, about 100 MB there; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000
SHARDS = 40
#: Of 100 texts, so many are rearranged for filling in their middle; and of 100 of those, with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), NEAR_DUPLICATE_SHINGLE)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read(spark, folder, "documents")
    overlap = F.col("overlap")
    ids = overlap["item_ids"]
    return docs.select("doc_id", decontaminate.benchmark_overlap(docs, read(spark, folder, "benchmark")).alias("overlap")).select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        overlap["n_hit"].alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(overlap).alias("contaminated"),
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token files written from all documents and read back."""
    tokenizer = token_files.tokenizer_definition(spark, tokenizer_file("word_bpe_49k.json"))
    files = token_files.write_token_files(read(spark, folder, "documents"), scratch_folder(spark, "tokens"), tokenizer, END_OF_TEXT)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_files.read_token_files(files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    vocabulary = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_BPE_RANKS))
    ids = encoded(spark, read(spark, folder, "documents"))
    return ids.withColumn("decoded", byte_bpe.decode("ids", vocabulary)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and packed byte-level BPE ``ids`` of all documents."""
    vocabulary = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_BPE_RANKS))
    return docs.select("doc_id", byte_bpe.encode("text", vocabulary, SPLIT_PATTERN).alias("ids"))


def is_held_out() -> Column:
    """The fifth of the documents that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fitted_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    """A quality model from a bounded sample of the labelled documents that are not held out."""
    labels = read(spark, folder, "labels").where(~is_held_out()).where("quality in (0, 1)").select("doc_id", "quality")
    sample = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(quality.MAX_LABELLED)
    return quality.fit_quality(read(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    score = quality.quality_score("text", fitted_quality(spark, folder))
    scored = read(spark, folder, "documents").select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one, on components scaled by 64 and cut to whole numbers."""
    vectors = read(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return metric_tree.top_inner_products(vectors.where(finite).select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)


def domain_resemblance(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles those labelled good, against all documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    if good.count() <= BROADCAST_IDS:  # spares shuffling the texts to meet their labels
        good = F.broadcast(good)
    return domain_scores.cross_entropy_difference(docs.join(good, "doc_id", "left"), F.col("good"), n_bytes=domain_scores.text_bytes(docs))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with character models from all documents."""
    return page_language.page_languages(read(spark, folder, "pages"), *page_language.fit_languages(read(spark, folder, "documents")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns found, and all spans."""
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", pii.personal_data("text", pii.fit_tagger(docs)).alias("spans"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def rearranged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end or left as it is, and the text restored from that.

    Cuts and order follow from the document's id, so that every run rearranges alike.
    """
    digest = F.sha2(F.concat(F.lit("42:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    moved_form = F.when(draws[3] % 100 < SUFFIX_FIRST, fill_in_middle.SUFFIX_FIRST).otherwise(fill_in_middle.PREFIX_FIRST)
    form = F.when(draws[2] % 100 >= REARRANGED, fill_in_middle.PLAIN).otherwise(moved_form)
    found = read(spark, folder, "documents").select("doc_id", fill_in_middle.fill_in_middle("text", *draws[:2], form).alias("x"))
    return found.select(
        "doc_id", F.col("x.n_tokens").alias("n"), "x.form", "x.prefix_chars", "x.middle_chars",
        F.sha2("x.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("x.output", "x.form"), 256).alias("restored_sha256"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among equal ones, its place in it, and its shard once there is one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shards.shard_of("doc_id", [1] * SHARDS).alias("shard"),
        shards.shard_of("doc_id", [1] * (SHARDS + 1)).alias("grown_shard"),
    )
    return shards.with_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
