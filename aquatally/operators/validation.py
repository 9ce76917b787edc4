"""Data quality checks on readings: validation rules, deduplication and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.readings import collection_date, is_censored, is_detection
from aquatally.functions.values import is_one_of, true_condition_names
from aquatally.operators.joins import join_lookup
from aquatally.operators.ordering import compute_exact_quantiles
from aquatally.sources.schemas import RESULT_KEY, SUMMARY_KEY
from aquatally.vocabulary import BELOW_LIMIT_SIGN, MEASURED_SIGN
from aquatally.workspace import materialize

_VALUE_COLUMN = "analytical_result_value"

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
SCORE_SCALE, OUTLIER_SCORE = 0.6745, 3.5

# Maximum group size for computing a median within a single task.
MAX_VALUES_PER_TASK = 200_000


def apply_validation_rules(readings: DataFrame, contaminants: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array and an ``outcome`` (passed or quarantined) to every reading."""
    known_contaminants = contaminants.select("contaminant", F.lit(True).alias("listed"))
    enriched = join_lookup(
        readings, known_contaminants, ["contaminant"], "left"
    ).withColumn("day", collection_date())
    value = F.col(_VALUE_COLUMN)
    reporting_limit = F.col("mrl")
    broken_rules = true_condition_names(
        missing_key=F.isnull("pwsid") | F.isnull("contaminant"),
        unknown_contaminant=F.isnotnull("contaminant") & F.isnull("listed"),
        bad_date=F.isnull("day"),
        future_date=F.col("day") > F.col("received_at").cast("date"),
        bad_limit=reporting_limit.isNull() | (reporting_limit <= 0),
        odd_sign=~is_one_of(
            "analytical_results_sign", (BELOW_LIMIT_SIGN, MEASURED_SIGN)
        ),
        censored_with_value=is_censored() & value.isNotNull(),
        detection_without_value=is_detection() & value.isNull(),
        detection_below_limit=is_detection() & (value < reporting_limit),
    )
    outcome = F.when(F.size("broken_rules") == 0, "passed").otherwise("quarantined")
    validated = enriched.select(*readings.columns, broken_rules.alias("broken_rules"))
    return validated.withColumn("outcome", outcome)


def get_latest_results(readings: DataFrame) -> DataFrame:
    """Deduplicate to the last received result per sample and contaminant, flagging conflicts.

    A reading with a null in either key forms its own group, which also avoids null-key skew.
    """
    result = F.struct("mrl", "analytical_results_sign", _VALUE_COLUMN)
    null_key_salt = F.when(
        F.isnull("sample_id") | F.isnull("contaminant"), F.col("seq")
    )
    deduplicated = readings.groupBy(*RESULT_KEY, null_key_salt.alias("keyless")).agg(
        F.max(F.struct("received_at", "seq", "pwsid", result.alias("result"))).alias(
            "latest"
        ),
        F.count("*").alias("num_versions"),
        (F.min(result) != F.max(result)).alias("conflicting"),
    )
    return deduplicated.select(
        "latest.seq",
        "latest.pwsid",
        *RESULT_KEY,
        "latest.result.*",
        "num_versions",
        "conflicting",
    )


def find_outliers(
    readings: DataFrame,
    min_group_size: int = 5,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Find outlier detections per system and contaminant using the median absolute deviation.

    Group sizes are computed first. Groups that fit in one task use a window function; larger ones
    get the same exact medians from a distributed ranking.
    """
    detections = readings.filter(is_detection()).select(
        "seq", *SUMMARY_KEY, _VALUE_COLUMN
    )
    values = materialize(detections.dropna())
    group_sizes = values.groupBy(*SUMMARY_KEY).count()
    large_groups = materialize(group_sizes.filter(F.col("count") > max_values_per_task))
    if large_groups.isEmpty():
        with_medians = _compute_windowed_medians(values)
    else:
        small_group_rows = _compute_windowed_medians(
            join_lookup(values, large_groups, SUMMARY_KEY, "left_anti")
        )
        with_medians = small_group_rows.unionByName(
            _compute_distributed_medians(join_lookup(values, large_groups, SUMMARY_KEY))
        )
    scaled_deviation = SCORE_SCALE * (F.col(_VALUE_COLUMN) - F.col("median_value"))
    return (
        with_medians.withColumn(
            "score", F.try_divide(scaled_deviation, "median_deviation")
        )
        .filter((F.col("count") >= min_group_size) & (F.abs("score") > OUTLIER_SCORE))
        .select(*values.columns, "median_value", "median_deviation", "score")
    )


def _compute_windowed_medians(values: DataFrame) -> DataFrame:
    group_window = Window.partitionBy(*SUMMARY_KEY)
    with_medians = values.withColumns(
        {
            "count": F.count("*").over(group_window),
            "median_value": F.median(_VALUE_COLUMN).over(group_window),
        }
    )
    median_deviation = F.median("deviation").over(group_window)
    return _with_deviation(with_medians).withColumn(
        "median_deviation", median_deviation
    )


def _compute_distributed_medians(values: DataFrame) -> DataFrame:
    medians = materialize(
        compute_exact_quantiles(
            values, SUMMARY_KEY, _VALUE_COLUMN, {"median_value": 0.5}
        )
    )
    deviations = _with_deviation(join_lookup(values, medians, SUMMARY_KEY))
    median_deviations = compute_exact_quantiles(
        deviations, SUMMARY_KEY, "deviation", {"median_deviation": 0.5}
    )
    return join_lookup(deviations, materialize(median_deviations), SUMMARY_KEY)


def _with_deviation(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "deviation", F.abs(F.col(_VALUE_COLUMN) - F.col("median_value"))
    )
