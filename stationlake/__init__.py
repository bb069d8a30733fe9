"""A Spark lakehouse for daily weather-station observations.

Raw headerless CSV deliveries (Bronze) are cleaned into Parquet partitioned by year and month
(Silver), from which three small aggregate tables (Gold) are published. Loads run as a one-time
historical backfill or as idempotent monthly increments; a month can be corrected without
disturbing the rest of the history.
"""

from stationlake.model import Lake, Period, YearRange

__all__ = ["Lake", "Period", "YearRange"]
