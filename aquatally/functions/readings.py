"""Column expressions for interpreting individual lab results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquatally.functions.values import parse_date
from aquatally.vocabulary import BELOW_LIMIT_SIGN

# A reading below its reporting limit is imputed as the limit divided by this value.
LIMIT_DIVISOR = math.sqrt(2)


def is_censored() -> Column:
    """Check whether the lab flagged a reading as below its reporting limit. Never returns null."""
    return F.col("analytical_results_sign").eqNullSafe(BELOW_LIMIT_SIGN)


def is_detection() -> Column:
    """Check whether the contaminant was detected: any sign other than ``<``, including null."""
    return ~is_censored()


def detected_value() -> Column:
    """Return the reported value for a detection, or null for a censored reading."""
    return F.when(is_detection(), F.col("analytical_result_value"))


def substitute_value(divisor: float = LIMIT_DIVISOR) -> Column:
    """Return the imputed value for a reading below its reporting limit."""
    return F.col("mrl") / divisor


def concentration(divisor: float = LIMIT_DIVISOR) -> Column:
    """Return the reported value, imputing censored readings even if they have a value."""
    reported_value = F.col("analytical_result_value")
    return F.when(is_censored(), substitute_value(divisor)).otherwise(reported_value)


def collection_date() -> Column:
    """Parse the sample collection date, returning null if it is missing or invalid."""
    return parse_date("collection_date")


def collection_quarter() -> Column:
    """Truncate the sample collection date to the first day of its calendar quarter."""
    return F.trunc(collection_date(), "quarter")
