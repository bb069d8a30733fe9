"""Strict parsing of raw text fields.

Raw deliveries carry dates and readings as text with dirt: padded, decimal, hexadecimal,
impossible dates. These parsers return null instead of failing, so one bad line never aborts
a load, and they accept only plain ASCII forms: Spark's own casts would trim white space and
accept other Unicode digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake._util import as_col

# An optional sign then ASCII digits only, to the very end of the text.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Exactly eight ASCII digits.
DATE_PATTERN = r"^[0-9]{8}\z"


def blank_to_null(col) -> Column:
    """Treat the empty string as a missing value, as a CSV reader does."""
    c = as_col(col)
    return F.when(c != F.lit(""), c)


def parse_int(col) -> Column:
    """The 32-bit integer a text holds, or null: '0' and '-9999' parse; ' 42', '12.5' and '1e3' do not."""
    c = as_col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_date(col) -> Column:
    """The date a ``yyyyMMdd`` text names, or null for malformed or impossible dates such as 31 February."""
    c = as_col(col)
    # A cast of yyyy-MM-dd takes under half the time of a parse by a format.
    iso = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    return F.when(c.rlike(DATE_PATTERN), iso.try_cast("date"))
