"""Command line for spark-submit: ``python -m stationlake <job> --lake <root> ...``.

Jobs:
  backfill   --first-year Y --last-year Y   clean history/ into Silver, then refresh Gold
  month      --year Y --month M             load one delivered month (skipped if present), refresh Gold
  correct    --year Y --month M             replace one month with its corrected delivery, refresh Gold
  load       --year Y --month M             only load one delivered month; run refresh afterwards
  catch-up                                  load every delivered month Silver lacks, refresh Gold
  replay     --requests PATH                apply a log of load requests (Parquet), refresh Gold
  refresh                                   recompute the three Gold tables
  compact                                   rewrite Silver months holding many small files
  quarantine                                write the rows that cleaning drops, with their reasons
  ingest                                    add the landing files that came since the last run
  register                                  register Silver and Gold for SQL and print row counts

--history, --landing, --silver and --gold name places outside the lake. With --database, a job that
changes the lake also registers its tables there, so that new months are visible by name. Loads print
the rows read, kept and dropped; every job prints its summary.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from stationlake.model import Lake, Period, YearRange
from stationlake.plans import jobs
from stationlake.plans.deliveries import apply_corrections
from stationlake.plans.requests import replay_requests
from stationlake.sources import catalog
from stationlake.streaming.ingest import start_landing_ingest

MONTH_JOBS = ("month", "correct", "load")
JOBS = ("backfill", *MONTH_JOBS, "catch-up", "replay", "refresh", "compact", "quarantine", "ingest", "late", "redeliver", "recover", "register")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stationlake", description="Weather-station lake jobs")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--lake", required=True, help="lake root, such as s3a://bucket/lake")
    for layer in ("history", "landing", "silver", "gold"):
        p.add_argument(f"--{layer}", help=f"where {layer} is, if not under the lake")
    p.add_argument("--first-year", type=int, default=2010)
    p.add_argument("--last-year", type=int, default=2019)
    p.add_argument("--year", type=int)
    p.add_argument("--month", type=int)
    p.add_argument("--requests", help="Parquet table of load requests")
    p.add_argument("--redelivered", help="Parquet table of months delivered again, with delivered_at")
    p.add_argument("--database", help="SQL database to register the tables in")
    return p


def _refreshed(spark: SparkSession, lake: Lake, report: jobs.LoadReport | None) -> DataFrame:
    if report:
        print(report)
    jobs.update_gold(spark, lake.silver, lake.gold)
    return jobs.run_summary(spark, lake, report, jobs.gold_row_counts(spark, lake.gold))


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one job and return its summary."""
    lake = Lake(args.lake, args.history, args.landing, args.silver, args.gold)
    years = YearRange(args.first_year, args.last_year)
    if args.job == "backfill":
        return _refreshed(spark, lake, jobs.load_history(spark, lake.history, lake.silver, years))
    if args.job in MONTH_JOBS:
        load = jobs.correct_month if args.job == "correct" else jobs.load_month
        report = load(spark, lake.landing, lake.silver, Period(args.year, args.month))
        if args.job != "load":
            return _refreshed(spark, lake, report)
        print(report)
    elif args.job == "catch-up":
        jobs.catch_up_months(spark, lake.landing, lake.silver).show(1000, truncate=False)
        return _refreshed(spark, lake, None)
    elif args.job == "replay":
        return replay_requests(spark, spark.read.parquet(args.requests), lake)
    elif args.job == "refresh":
        return jobs.refresh_gold(spark, lake.silver, lake.gold)
    elif args.job == "compact":
        return jobs.compact_silver(spark, lake.silver)
    elif args.job == "quarantine":
        jobs.quarantine_rejected(spark, lake.history, lake.quarantine, years)
    elif args.job == "ingest":
        start_landing_ingest(spark, lake, f"{lake.state}/landing").awaitTermination()
        return _refreshed(spark, lake, None)
    elif args.job == "late":
        return _refreshed(spark, lake, jobs.load_new_files(spark, jobs.delivered_files(spark, lake.landing), lake.silver))
    elif args.job == "redeliver":
        apply_corrections(spark, spark.read.parquet(args.redelivered), lake.silver).orderBy("delivered_at").show(1000, truncate=False)
        return _refreshed(spark, lake, None)
    elif args.job == "recover":
        return jobs.recover_lake(spark, lake)
    return None


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.job in MONTH_JOBS and (args.year is None or args.month is None):
        raise SystemExit("--year and --month are required")
    if args.job == "replay" and not args.requests:
        raise SystemExit("--requests is required")
    if args.job == "redeliver" and not args.redelivered:
        raise SystemExit("--redelivered is required")
    if args.job == "register" and not args.database:
        args.database = "weather"
    spark = SparkSession.builder.appName(f"stationlake-{args.job}").getOrCreate()
    summary = run(spark, args)
    if summary is not None:
        summary.show(1000, truncate=False)
    if args.database:
        lake = Lake(args.lake, args.history, args.landing, args.silver, args.gold)
        catalog.register_tables(spark, lake, args.database).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
