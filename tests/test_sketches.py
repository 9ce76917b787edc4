"""Tests that sketch-based estimates stay within their documented error bounds."""

import math

from pyspark.sql import functions as F

from aquatally.operators.distributions import estimate_distinct_counts
from aquatally.plans.distributions import (
    approx_concentration_quantiles,
    approx_monitoring_reach,
)
from aquatally.plans.inputs_sql import READINGS
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    groups = fetch_sql_rows(
        any_dir,
        f"""
        WITH found AS (FROM {READINGS} WHERE detected AND contaminant || concentration IS NOT NULL)
        SELECT 'state', state, contaminant, list(concentration ORDER BY concentration)
        FROM found WHERE state IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'nation', 'ALL', contaminant, list(concentration ORDER BY concentration)
        FROM found GROUP BY ALL""",
    )
    exact = {group[:3]: group[3] for group in groups}
    result = approx_concentration_quantiles(spark, any_dir)
    estimates = {row[:3]: row[3:] for row in collect_rows(result)}
    assert estimates.keys() == exact.keys()
    for key, (size, *quantiles) in estimates.items():
        assert size == len(exact[key]) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * size), 1)
            max_rank = min(math.ceil((probability + 0.005) * size) + 1, size)
            assert exact[key][min_rank - 1] <= estimate <= exact[key][max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    quarterly_counts = fetch_sql_rows(
        any_dir,
        f"""WITH dated AS (
            SELECT *, count(DISTINCT pwsid)
                          OVER (PARTITION BY contaminant ORDER BY quarter_start) AS n
            FROM {READINGS} WHERE contaminant IS NOT NULL AND day IS NOT NULL)
        SELECT contaminant, quarter_start, count(*), count(DISTINCT sample_id),
               count(DISTINCT pwsid), max(n)
        FROM dated GROUP BY ALL""",
    )
    exact = {row[:3]: row[3:] for row in quarterly_counts}
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(approx_monitoring_reach(spark, any_dir))
    }
    assert estimates.keys() == exact.keys()
    for key in exact:
        for estimate, count in zip(estimates[key], exact[key]):
            assert abs(estimate - count) <= max(0.05 * count, 2)


def test_large_distinct_counts_are_invariant_to_duplicates_order_and_partitioning(
    spark,
):
    readings = spark.range(200_000, numPartitions=1).selectExpr(
        "string(id) AS sample_id",
        "string(id % 3000) AS pwsid",
        "'PFOA' AS contaminant",
        "IF(id < 150000, '2024-01-01', '2024-04-01') AS collection_date",
    )
    estimates = estimate_distinct_counts(readings)
    assert abs(estimates.agg(F.max("approx_samples")).first()[0] / 150_000 - 1) < 0.05
    doubled = estimates.withColumn("num_readings", F.col("num_readings") * 2)
    assert_same_rows(
        estimate_distinct_counts(readings.union(readings).repartition(7)), doubled
    )
    assert_same_rows(
        estimate_distinct_counts(readings.sortWithinPartitions(F.desc("sample_id"))),
        estimates,
    )
