"""UK-style postcode cleaning and hierarchy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.util import as_col

# Postcode area: the leading one or two letters.
AREA_PATTERN = r"^[A-Z]{1,2}"
# Outward code: area letters, a digit, then an optional letter or digit.
OUTWARD_PATTERN = r"^[A-Z]{1,2}[0-9][0-9A-Z]?"


def clean_postcode(c) -> Column:
    """Remove all white space, upper-case, and put one space before the last three characters.

    Values shorter than five characters after stripping are only upper-cased. NULL stays NULL.
    """
    packed = F.upper(F.regexp_replace(as_col(c), r"\s", ""))
    n = F.length(packed)
    return F.when(
        n >= 5, F.concat(F.substring(packed, F.lit(1), n - 3), F.lit(" "), F.substring(packed, n - 2, F.lit(3)))
    ).otherwise(packed)


def postcode_area(c) -> Column:
    """Leading one or two letters of the upper-cased postcode, else NULL."""
    return F.regexp_substr(F.upper(as_col(c)), F.lit(AREA_PATTERN))


def outward_code(c) -> Column:
    """Outward code of the upper-cased postcode, else NULL."""
    return F.regexp_substr(F.upper(as_col(c)), F.lit(OUTWARD_PATTERN))
