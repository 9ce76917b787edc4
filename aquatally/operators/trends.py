"""Time series analysis of contamination.

Readings are aggregated by day or quarter before any window function runs. Valid dates span 200
years, so a window holds at most 800 quarters or about 73,000 days, regardless of reading volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION, sum_or_zero, weighted_mean
from aquatally.functions.answers import reports_treatment
from aquatally.functions.readings import (
    collection_date,
    collection_quarter,
    concentration,
    detected_value,
    is_detection,
)
from aquatally.functions.values import parse_number, quarter_number
from aquatally.operators.exposure import get_screening_levels
from aquatally.operators.joins import join_lookup
from aquatally.sources.schemas import AREA_KEY, SAMPLE_KEY, SUMMARY_KEY
from aquatally.workspace import materialize

_SERIES_KEY = ("pwsid", "facility_id", "contaminant")
_DAYS_PER_YEAR = 365.25

# Log differences within this tolerance are floating-point error from the underlying means.
_ROUNDING_TOLERANCE = 1e-12


def compute_quarterly_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``quarter_mean`` concentration per key and ``quarter_start``, dropping nulls."""
    dated_readings = readings.select(
        *keys,
        collection_quarter().alias("quarter_start"),
        concentration().alias("concentration")
    )
    grouped = dated_readings.dropna().groupBy(*keys, "quarter_start")
    return grouped.agg(F.avg("concentration").alias("quarter_mean"))


def compute_area_trend(
    readings: DataFrame, prefixes: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute each area's quarterly weighted mean, with its one-quarter and one-year lags."""
    system_means = compute_quarterly_means(readings, SUMMARY_KEY).join(
        prefixes.join(populations, "pwsid"), "pwsid"
    )
    area_means = system_means.groupBy(*AREA_KEY, "quarter_start").agg(
        F.count("*").alias("num_systems"),
        weighted_mean("quarter_mean").alias("mean_concentration"),
    )
    area_window = Window.partitionBy(*AREA_KEY).orderBy("quarter")

    def lagged_mean(num_quarters: int) -> Column:
        return F.max("mean_concentration").over(
            area_window.rangeBetween(-num_quarters, -num_quarters)
        )

    lag_columns = {
        "previous_quarter_mean": lagged_mean(1),
        "previous_year_mean": lagged_mean(4),
    }
    with_quarter_number = area_means.withColumn(
        "quarter", quarter_number("quarter_start")
    )
    return with_quarter_number.withColumns(lag_columns).drop("quarter")


def compute_rolling_annual_averages(
    readings: DataFrame, contaminants: DataFrame
) -> DataFrame:
    """Compare each facility's rolling mean over four calendar quarters to the screening level."""
    with_screening_levels = join_lookup(
        readings, get_screening_levels(contaminants), ["contaminant"]
    )
    quarterly_means = compute_quarterly_means(
        with_screening_levels, [*_SERIES_KEY, "screening_level"]
    )
    rolling_window = (
        Window.partitionBy(*_SERIES_KEY).orderBy("quarter").rangeBetween(-3, 0)
    )
    annual_averages = quarterly_means.withColumn(
        "quarter", quarter_number("quarter_start")
    ).withColumns(
        {
            "annual_average": F.avg("quarter_mean").over(rolling_window),
            "num_quarters": F.count("*").over(rolling_window),
        }
    )
    is_above_level = F.col("annual_average") > F.col("screening_level")
    return annual_averages.withColumn("above_level", is_above_level).drop(
        "quarter", "screening_level"
    )


def _filter_series_by_min_detections(
    readings: DataFrame, keys: Sequence[str], min_detections: int
) -> DataFrame:
    """Keep series with at least ``min_detections`` detections; most have none and are pruned."""
    detection_counts = (
        readings.filter(is_detection()).dropna(subset=keys).groupBy(*keys).count()
    )
    eligible_keys = materialize(
        detection_counts.filter(F.col("count") >= min_detections).drop("count")
    )
    return join_lookup(readings, eligible_keys, keys, "left_semi")


def find_detection_streaks(readings: DataFrame, min_dates: int = 2) -> DataFrame:
    """Find runs of consecutive sampling days with a detection, per facility and contaminant."""
    daily_results = (
        _filter_series_by_min_detections(readings, _SERIES_KEY, min_dates)
        .withColumn("day", collection_date())
        .dropna(subset="day")
        .groupBy(*_SERIES_KEY, "day")
        .agg(
            F.bool_or(is_detection()).alias("positive"),
            F.max(detected_value()).alias("peak"),
        )
    )
    # Gaps and islands: a streak's days share the same count of later non-detect days (0 if ongoing).
    descending_window = Window.partitionBy(*_SERIES_KEY).orderBy(F.desc("day"))
    cumulative_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_results.withColumn(
            "clean_days_after", F.count_if(~F.col("positive")).over(cumulative_window)
        )
        .filter("positive")
        .groupBy(*_SERIES_KEY, "clean_days_after")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("num_dates"),
            F.max("peak").alias("peak_value"),
            (F.col("clean_days_after") == 0).alias("ongoing"),
        )
        .filter(F.col("num_dates") >= min_dates)
        .drop("clean_days_after")
    )


def fit_trends(
    readings: DataFrame, min_days: int = 4, min_span_days: int = 180
) -> DataFrame:
    """Fit a log-linear regression of each system's daily mean concentration on time.

    ``annual_factor`` is the multiplicative change in concentration per year, and ``r_squared`` the
    fraction of variance explained. A series must span ``min_span_days`` and have detections on
    ``min_days`` days, so that a change in the reporting limit alone is not mistaken for a trend.
    """
    daily_log_means = (
        _filter_series_by_min_detections(readings, SUMMARY_KEY, min_days)
        .withColumns({"day": collection_date(), "level": concentration()})
        .filter("day IS NOT NULL AND level > 0")
        .groupBy(*SUMMARY_KEY, "day")
        .agg(
            F.log(F.avg("level")).alias("log"),
            F.bool_or(is_detection()).alias("positive"),
        )
    )
    years = F.unix_date("day") / _DAYS_PER_YEAR
    has_variance = F.max("log") - F.min("log") > _ROUNDING_TOLERANCE
    trends = daily_log_means.groupBy(*SUMMARY_KEY).agg(
        F.count("*").alias("num_days"),
        F.count_if("positive").alias("num_positive_days"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.exp(F.regr_slope("log", years)).alias("annual_factor"),
        F.when(has_variance, F.regr_r2("log", years)).alias("r_squared"),
    )
    meets_min_span = F.datediff("last_date", "first_date") >= min_span_days
    return trends.filter((F.col("num_positive_days") >= min_days) & meets_min_span)


def compute_reporting_delays(readings: DataFrame) -> DataFrame:
    """Compute the delay in days from collection to receipt, per state and collection quarter.

    Every reading is counted: a null state or date forms its own group, and readings that are
    undated or dated after their receipt count towards ``num_without_delay``. Quantiles are exact
    and computed from a histogram of delays, which stays small because the date range is bounded.
    """
    elapsed_days = F.datediff(F.col("received_at").cast("date"), "day")
    delay = F.when(elapsed_days >= 0, elapsed_days)
    histogram = (
        readings.withColumn("day", collection_date())
        .groupBy(
            "state",
            F.trunc("day", "quarter").alias("quarter_start"),
            delay.alias("days"),
        )
        .count()
    )
    return histogram.groupBy("state", "quarter_start").agg(
        F.sum("count").alias("num_readings"),
        F.sum(F.expr("IF(days IS NULL, count, 0)")).alias("num_without_delay"),
        weighted_mean("days", "count").alias("mean_days"),
        F.percentile("days", 0.5, F.col("count")).alias("median_days"),
        F.percentile("days", 0.95, F.col("count")).alias("p95_days"),
        F.max("days").cast("long").alias("max_days"),
    )


def compare_before_after_treatment(
    readings: DataFrame, answers: DataFrame
) -> DataFrame:
    """Compare each system's mean concentrations before and after treatment starts.

    Treatment starts on the date of the first sample reported as treated; that date counts as after.
    """
    dated_readings = readings.withColumn("day", collection_date()).dropna(
        subset=[*SUMMARY_KEY, "day"]
    )
    treated_samples = (
        answers.filter(reports_treatment()).select(*SAMPLE_KEY).dropna().distinct()
    )
    treatment_starts = materialize(
        dated_readings.groupBy(*SAMPLE_KEY)
        .agg(F.min("day").alias("day"))
        .join(treated_samples, list(SAMPLE_KEY))
        .groupBy("pwsid")
        .agg(F.min("day").alias("treatment_start"))
    )
    is_before = F.col("day") < F.col("treatment_start")
    value_before = F.when(is_before, concentration())
    value_after = F.when(~is_before, concentration())
    return (
        join_lookup(dated_readings, treatment_starts, ["pwsid"])
        .groupBy(*SUMMARY_KEY, "treatment_start")
        .agg(
            F.count(value_before).alias("num_before"),
            F.count(value_after).alias("num_after"),
            F.avg(value_before).alias("mean_before"),
            F.avg(value_after).alias("mean_after"),
        )
        .filter("num_before > 0 AND num_after > 0")
    )


def weight_by_historical_populations(
    readings: DataFrame, filings: DataFrame
) -> DataFrame:
    """Compute the national mean per quarter, weighted by populations as of the quarter's start."""
    quarterly_means = compute_quarterly_means(readings, SUMMARY_KEY)
    quarter = quarter_number("quarter_start")
    filings_to_date = F.filter(
        "timeline", lambda filing: filing["first_quarter"] <= quarter
    )
    as_of_population = F.array_max(filings_to_date)[POPULATION]
    timelines = _build_population_timelines(filings)
    with_population = quarterly_means.join(timelines, "pwsid", "left").withColumn(
        POPULATION, as_of_population
    )
    return with_population.groupBy("contaminant", "quarter_start").agg(
        F.count(POPULATION).alias("num_weighted"),
        F.count_if(F.isnull(POPULATION)).alias("num_unweighted"),
        sum_or_zero(POPULATION).alias(POPULATION),
        weighted_mean("quarter_mean").alias("mean_concentration"),
    )


def _build_population_timelines(filings: DataFrame) -> DataFrame:
    """Build an array per system of populations as of quarter start, at most one per quarter."""
    effective_date = F.col("effective_date")
    first_quarter = quarter_number("effective_date") + (
        effective_date > F.trunc(effective_date, "quarter")
    ).cast("int")
    population = F.when(F.col("filed") > 0, F.col("filed"))
    return (
        filings.dropna(subset=["pwsid", "effective_date"])
        .withColumn("filed", parse_number("population_served_count"))
        .groupBy("pwsid", first_quarter.alias("first_quarter"))
        .agg(F.max_by(population, F.struct(effective_date, "seq")).alias(POPULATION))
        .groupBy("pwsid")
        .agg(F.collect_list(F.struct("first_quarter", POPULATION)).alias("timeline"))
    )
