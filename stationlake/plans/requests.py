"""The monthly workflow's trigger log: validating requests and replaying them against the lake.

Payloads are parsed with Spark's VARIANT functions, which keep JSON's own types, so an integer
is told apart from the string "2021", the decimal 2.0 and null without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.model import Lake, Period
from stationlake.plans.jobs import clean_folders, held_months, landing_months, refresh_gold
from stationlake.sources import writes
from stationlake.sources.silver import publish_silver

MODES = ("append", "correct")


def _json_integer(v, path: str):
    """The integer at ``path`` when the JSON value there is an integer, else null."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind == F.lit("BIGINT"), F.try_variant_get(v, path, "bigint"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request with whether it is valid, its mode and the month it should load.

    Valid means: the payload, ignoring surrounding white space, is one JSON object whose
    ``year`` is a four-digit JSON integer and ``month`` a JSON integer from 1 to 12, and whose
    ``mode``, if present, is 'append' or 'correct' in any case. Scheduled requests fire in the
    month after the one they should load, so their target is the month before the payload's.
    """
    text = F.regexp_replace("payload", r"^\s+|\s+$", "")
    v = F.try_parse_json(text)
    # The parser stops after the first value; text after it breaks at least one of these two.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = alone[0].isNotNull() & alone[1].isNotNull() & F.try_variant_get(alone[0], "$[1]", "variant").isNull()
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<") & single, F.lit(False))
    year = _json_integer(v, "$.year")
    month = _json_integer(v, "$.month")
    mode_value = F.try_variant_get(v, "$.mode", "variant")
    mode_text = F.lower(F.try_variant_get(v, "$.mode", "string"))
    mode_ok = mode_value.isNull() | (
        (F.schema_of_variant(mode_value) == F.lit("STRING")) & mode_text.isin(*MODES)
    )
    valid = (
        is_object
        & F.coalesce(year.between(1000, 9999), F.lit(False))
        & F.coalesce(month.between(1, 12), F.lit(False))
        & F.coalesce(mode_ok, F.lit(False))
    )
    scheduled = F.col("trigger") == F.lit("schedule")
    target_year = F.when(scheduled & (month == 1), year - 1).otherwise(year)
    target_month = F.when(scheduled, F.when(month == 1, F.lit(12)).otherwise(month - 1)).otherwise(month)
    return (
        requests.dropDuplicates(["request_id"])
        .withColumn("valid", valid)
        .select(
            "request_id",
            "requested_at",
            "trigger",
            "valid",
            F.when(F.col("valid"), F.coalesce(mode_text, F.lit("append"))).alias("mode"),
            F.when(F.col("valid"), target_year.cast("int")).alias("target_year"),
            F.when(F.col("valid"), target_month.cast("int")).alias("target_month"),
        )
    )


def replay_requests(spark: SparkSession, requests: DataFrame, lake: Lake) -> DataFrame:
    """Apply the whole request log to the lake as if each request ran in time order, then refresh Gold.

    An append loads its month only if Silver does not hold it yet; a correction replaces its
    month; invalid requests, appends without usable rows and corrections without usable rows
    change nothing. Every request for a month reads the same delivery folder, so the final lake
    follows directly: a month is rewritten with its delivery's kept rows when a valid correction
    names it, or when a valid append names it and Silver did not hold it before. All those months
    are cleaned in one scan and moved into Silver together, and Gold is refreshed
    once, since it depends only on Silver.

    Returns one row per request with the status it gets in time order: 'invalid', 'loaded',
    'skipped' (Silver already held the month), 'empty' (nothing usable delivered), 'corrected' or
    'failed' (a correction without usable rows), with the month's raw and kept rows where read.
    """
    plan = validate_requests(requests)
    valid = plan.where("valid")
    wanted = [Period(r["y"], r["m"]) for r in valid.select(F.col("target_year").alias("y"), F.col("target_month").alias("m")).distinct().collect()]

    writes.finish_moves(spark, lake.silver)
    held = held_months(spark, lake.silver, wanted)
    corrected = {(r["y"], r["m"]) for r in valid.where("mode = 'correct'").select(F.col("target_year").alias("y"), F.col("target_month").alias("m")).distinct().collect()}
    delivered = set(landing_months(spark, lake.landing))
    needed = [p for p in wanted if p in delivered and ((p.year, p.month) in corrected or (p.year, p.month) not in held)]
    counts: dict[tuple[int, int], tuple[int, int]] = {}
    if needed:
        raw_rows, staged = clean_folders(spark, lake.landing, needed, lake.silver)
        publish_silver(spark, staged)
        counts = {month: (n, staged.rows.get(month, 0)) for month, n in raw_rows.items()}
    refresh_gold(spark, lake.silver, lake.gold)

    facts = spark.createDataFrame(
        [(y, m, counts.get((y, m), (0, 0))[0], counts.get((y, m), (0, 0))[1], (y, m) in held, (y, m) in counts) for y, m in ((p.year, p.month) for p in wanted)],
        "target_year int, target_month int, month_raw bigint, month_kept bigint, held boolean, delivered boolean",
    )
    earlier = Window.partitionBy("target_year", "target_month").orderBy("requested_at", "request_id")
    with_facts = plan.join(F.broadcast(facts), ["target_year", "target_month"], "left").withColumn(
        "earlier_valid",
        F.sum(F.col("valid").cast("int")).over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
    )
    usable = F.col("month_kept") > 0
    loaded_before = F.col("held") | (usable & (F.coalesce(F.col("earlier_valid"), F.lit(0)) > 0))
    status = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("mode") == "correct", F.when(usable, F.lit("corrected")).otherwise(F.lit("failed")))
        .when(loaded_before, F.lit("skipped"))
        .when(usable, F.lit("loaded"))
        .otherwise(F.lit("empty"))
    )
    read_month = F.col("status").isin("loaded", "corrected") | ((F.col("status") == "empty") & F.col("delivered"))
    return (
        with_facts.withColumn("status", status)
        .select(
            "request_id",
            "requested_at",
            "trigger",
            "valid",
            "mode",
            "target_year",
            "target_month",
            "status",
            F.when(read_month, F.col("month_raw")).when(F.col("status").isin("skipped", "empty"), F.lit(0)).cast("long").alias("raw_rows"),
            F.when(read_month, F.col("month_kept")).when(F.col("status").isin("skipped", "empty"), F.lit(0)).cast("long").alias("kept_rows"),
        )
    )

