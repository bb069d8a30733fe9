"""Column expressions: parsing, cleaning rules and unit conversion.

Every function returns a built-in Spark ``Column`` so that the work stays inside the JVM's
generated code and Catalyst can push the predicates into the scans.
"""

from stationlake.functions.parsing import blank_to_null, parse_date, parse_int
from stationlake.functions.rules import (
    drop_reason,
    has_value,
    in_period,
    in_years,
    is_element,
    keep_row,
    passed_qc,
)
from stationlake.functions.units import (
    celsius,
    country_code,
    metric_unit,
    metric_value,
    millimetres,
    rounded_mean_of_tenths,
    tenths_of_mm,
)

__all__ = [
    "blank_to_null",
    "celsius",
    "country_code",
    "drop_reason",
    "has_value",
    "in_period",
    "in_years",
    "is_element",
    "keep_row",
    "metric_unit",
    "metric_value",
    "millimetres",
    "parse_date",
    "parse_int",
    "passed_qc",
    "rounded_mean_of_tenths",
    "tenths_of_mm",
]
