"""Feature vectors for water systems, with one entry per contaminant in ``COMMON_CONTAMINANTS`` order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.readings import concentration, detected_value, is_detection
from aquatally.functions.values import index_in
from aquatally.vocabulary import COMMON_CONTAMINANTS

NUM_AXES = len(COMMON_CONTAMINANTS)


def array_over_axes(template: str) -> Column:
    """Build an array column by substituting each axis index for ``{axis}`` in a SQL template."""
    return F.expr(
        f"array({', '.join(template.format(axis=axis) for axis in range(NUM_AXES))})"
    )


def sum_over_axes(template: str) -> Column:
    """Sum a SQL template over all axes, substituting each axis index for ``{axis}``."""
    return F.expr(" + ".join(template.format(axis=axis) for axis in range(NUM_AXES)))


def with_contaminant_axis(readings: DataFrame) -> DataFrame:
    """Add the ``axis`` index, keeping only readings with a system ID and a common contaminant."""
    indexed = readings.withColumn("axis", index_in("contaminant", COMMON_CONTAMINANTS))
    return indexed.dropna(subset=["pwsid", "axis"])


def log_profiles(readings: DataFrame) -> DataFrame:
    """Compute each system's mean concentrations (``means``) and their logarithms (``profile``).

    Entries are null unless the mean is positive and finite.
    """
    mean = "avg(IF(axis = {axis}, concentration, NULL))"
    return (
        with_contaminant_axis(readings)
        .withColumn("concentration", concentration())
        .groupBy("pwsid")
        .agg(
            array_over_axes(
                f"IF({mean} > 0 AND {mean} < double('inf'), {mean}, NULL)"
            ).alias("means"),
            F.bool_or(is_detection()).alias("has_detection"),
        )
        .withColumn("profile", array_over_axes("ln(means[{axis}])"))
    )


def complete_log_profiles(readings: DataFrame) -> DataFrame:
    """Return the ``profile`` of each system with a positive mean for every common contaminant."""
    is_complete = sum_over_axes("profile[{axis}]").isNotNull()
    return log_profiles(readings).filter(is_complete).drop("means")


def fingerprints(readings: DataFrame) -> DataFrame:
    """Compute each contaminant's peak as a share of ``total_peak``, per system with a detection."""
    peak = "max(IF(axis = {axis}, analytical_result_value, 0))"
    return (
        with_contaminant_axis(readings)
        .filter(detected_value() > 0)
        .groupBy("pwsid")
        .agg(array_over_axes(peak).alias("peaks"))
        .withColumn("total_peak", sum_over_axes("peaks[{axis}]"))
        .select(
            "pwsid",
            "total_peak",
            array_over_axes("peaks[{axis}] / total_peak").alias("fingerprint"),
        )
    )
