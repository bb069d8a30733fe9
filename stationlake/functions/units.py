"""Unit conversion and exact rounding of published measures.

Silver keeps the raw integer; conversion happens only when a measure is published. Means are
rounded in integer arithmetic so that a tie such as 1.005 always rounds away from zero, on any
engine, rather than depending on how a double happens to land.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake._util import as_col


def country_code(station_id="station_id") -> Column:
    """The first two characters of the station id, exactly as written; null for a null id."""
    return F.substring(as_col(station_id), 1, 2)


def celsius(tenths) -> Column:
    """Tenths of a degree to degrees Celsius."""
    return as_col(tenths).cast("double") / F.lit(10.0)


def tenths_of_mm(element="element", value="value") -> Column:
    """A precipitation reading in tenths of a millimetre: PRCP is stored so, SNOW in whole mm."""
    v = as_col(value).cast("long")
    return F.when(as_col(element) == F.lit("SNOW"), v * F.lit(10)).otherwise(v)


def metric_value(element="element", value="value") -> Column:
    """A reading in degrees Celsius or millimetres: value/10 except SNOW, already in mm."""
    v = as_col(value).cast("double")
    return F.when(as_col(element) == F.lit("SNOW"), v).otherwise(v / F.lit(10.0))


def millimetres(element="element", value="value") -> Column:
    """A PRCP or SNOW reading in millimetres."""
    return metric_value(element, value)


def metric_unit(element="element") -> Column:
    """'C' for temperatures, 'mm' for precipitation and snowfall."""
    e = as_col(element)
    return F.when(e.isin("TMAX", "TMIN"), F.lit("C")).when(e.isin("PRCP", "SNOW"), F.lit("mm"))


def rounded_mean_of_tenths(total: str, count: str) -> Column:
    """``round(total / (10 * count), 2)``, half away from zero, computed exactly.

    ``total`` is an integer sum of tenths and ``count`` the number of rows. With
    ``a = 10 * |total| / count`` the half-away rounding of ``a`` is
    ``floor((20 * |total| + count) / (2 * count))``, which integer division computes exactly.
    """
    return F.expr(
        f"CAST(sign({total}) * ((20 * abs({total}) + {count}) div (2 * {count})) AS DOUBLE) / 100"
    )
