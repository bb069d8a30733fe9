"""Prepare a corpus for training: keep good texts once, without benchmark passages or personal data, as token ids.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before kept and ``folder`` holds
the tables that models are fitted on. Its result is written as Parquet and read again for the next one.
Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import decontaminate, personal_data, quality, queries, simhash
from stationlake.session import scratch_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the quality classifier rejects."""
    return docs.where(quality.quality_score("text", queries.fitted_quality(spark, folder)) >= queries.GOOD_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows without an id come after all others. Where ids are equal, a hash of the row decides, and of
    repeated rows one stays.
    """
    missing = F.col("doc_id").isNull()
    key = F.struct(missing.alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("row"))
    rows = docs.withColumn("_key", key)
    groups = simhash.near_duplicates(rows, queries.NEAR_DUPLICATE_SHINGLE, id_col="_key")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_key"))
    return rows.join(others, "_key", "left_anti").dropDuplicates(["_key"]).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    overlap = decontaminate.benchmark_overlap(docs, queries.read(spark, folder, "benchmark"))
    return docs.withColumn("_overlap", overlap).where(~decontaminate.is_contaminated(F.col("_overlap"))).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and bring ``n_chars`` up to date."""
    clean = docs.withColumn("text", personal_data.masked("text", personal_data.fit_tagger(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, with their number."""
    ids = queries.encoded(spark, docs)
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in a folder of tables."""
    docs, out = queries.read(spark, folder, "documents"), scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
