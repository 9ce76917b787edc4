"""Tests that skew handling preserves results and that query plans stay efficient."""

import contextlib
import io
import random
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.operators.distributions import (
    reverse_kaplan_meier,
    compute_weighted_quantiles,
)
from aquatally.operators.exclusions import rank_by_detections, with_panel_size
from aquatally.operators.joins import join_lookup
from aquatally.operators.mixtures import cooccurrence, find_panel_gaps, frequent_sets
from aquatally.operators.networks import (
    find_networks,
    propagate_states,
    propagate_detection_rates,
)
from aquatally.operators.ordering import (
    BLOCK_COLUMN,
    compute_exact_quantiles,
    rank_distinct_values,
)
from aquatally.operators.validation import find_outliers
from aquatally.plans import cleaning, distributions_sql, exposure, quality_sql
from aquatally.plans.inputs import Inputs
from tests.compare import assert_matches_sql, assert_same_rows
from tests.data import reading, make_service_zips


@pytest.fixture
def as_if_huge(configure) -> None:
    """Simulate large tables by disabling auto-broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def test_join_lookup_splits_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(120_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(pdf) == 120_000 and (pdf["count"][pdf.key == "hot"] == 40_000).all()
    assert pdf.task.value_counts().max() < 12_000


def test_ranking_splits_single_group_into_blocks(spark, as_if_huge):
    df = spark.range(50_001).selectExpr("'hot' AS key", "double(id * id) AS value")
    block_sizes = (
        rank_distinct_values(df, ["key"], "value").groupBy(BLOCK_COLUMN).count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 5_000
    quantiles = compute_exact_quantiles(
        df, ["key"], "value", {"least": 0, "median": 0.5, "most": 1}
    )
    assert_same_rows(quantiles, [("hot", 0.0, 25_000.0**2, 50_000.0**2)])


def test_detection_ranking_handles_high_cardinality_with_ties(spark, as_if_huge):
    df = spark.range(30_000).selectExpr(
        "string(id) AS contaminant", "id % 3 AS num_detections"
    )
    ranks = rank_by_detections(df).groupBy("num_detections", "detection_rank").count()
    assert_same_rows(ranks, [(2, 1, 10_000), (1, 10_001, 10_000), (0, 20_001, 10_000)])


def test_with_panel_size_splits_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(120_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS pwsid",
        "hex(xxhash64(id)) AS contaminant",
    )
    pdf = with_panel_size(df).withColumn("task", F.spark_partition_id()).toPandas()
    assert list(pdf.num_contaminants[pdf.pwsid == "hot"]) == [40_000] * 40_000
    assert pdf.task.value_counts().max() < 12_000


def test_outliers_with_distributed_medians_match_sql(spark, odd_dir, as_if_huge):
    outliers = find_outliers(Inputs(spark, odd_dir).readings, max_values_per_task=6)
    assert_matches_sql(outliers, odd_dir, quality_sql.READING_OUTLIERS_SQL)


def test_multi_block_distributions_match_sql(spark, sample_dir, as_if_huge):
    inputs = Inputs(spark, sample_dir)
    curve = reverse_kaplan_meier(inputs.readings)
    assert_matches_sql(
        curve, sample_dir, distributions_sql.CENSORED_DISTRIBUTION_CURVE_SQL
    )
    quantiles = compute_weighted_quantiles(inputs.summary, inputs.populations)
    assert_matches_sql(
        quantiles, sample_dir, distributions_sql.POPULATION_WEIGHTED_QUANTILES_SQL
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_and_high_degree_zip_each_form_one_connected_component(
    make_inputs, shuffled
):
    zips = [f"{i:05}" for i in range(1, 1_002)]
    if shuffled:
        random.Random(5).shuffle(zips)
    chain_edges = [
        row
        for i, pair in enumerate(pairwise(zips))
        for row in make_service_zips(f"C{i}", *pair)
    ]
    hub_edges = [
        row for i in range(3_000) for row in make_service_zips(f"H{i}", "99999")
    ]
    inputs = make_inputs(service_zips=chain_edges + hub_edges)
    networks = find_networks(inputs.zips, inputs.populations)
    assert_same_rows(
        networks.groupBy("network_id", "num_systems", "num_zips").count(),
        [("C0", 1_000, 1_001, 1_000), ("H0", 3_000, 1, 3_000)],
    )


def test_states_and_detection_rates_propagate_along_chain(make_inputs):
    zips = [f"{100 + hop}01" for hop in range(19)]
    edges = [
        row
        for hop, pair in enumerate(pairwise(zips))
        for row in make_service_zips(f"S{hop + 1}", *pair)
    ]
    inputs = make_inputs(
        readings=[
            reading(f"S{n}", "PFOA", 1.0, state="01" if n else "VT") for n in range(19)
        ],
        service_zips=make_service_zips("S0", zips[0]) + edges,
    )
    states = propagate_states(inputs.summary, inputs.prefixes)
    assert_same_rows(states, [(zip5[:3], "VT", hop) for hop, zip5 in enumerate(zips)])

    rates = propagate_detection_rates(
        inputs.readings.where("pwsid = 'S0'"), inputs.zips
    )
    reached = [(f"S{hop}", hop == 0, 1.0, hop) for hop in range(11)]
    assert_same_rows(
        rates, reached + [(f"S{hop}", False, None, None) for hop in range(11, 19)]
    )


def test_propagation_picks_nearest_then_lowest_state_and_leaves_unreachable_null(
    make_inputs,
):
    seeds = {"VT": ["10001"], "NY": ["20001"], "AL": ["30001"]}
    unresolved = {
        "a": ["10001", "50001"],
        "b": ["20001", "50001"],
        "island": ["90001", "90101"],
    }
    unresolved |= {"c": ["30001", "40001"], "d": ["40001", "50001"]}
    systems = {**seeds, **unresolved}
    inputs = make_inputs(
        readings=[
            reading(pwsid, "PFOA", state="01" if pwsid in unresolved else pwsid)
            for pwsid in systems
        ],
        service_zips=[
            row
            for pwsid in systems
            for row in make_service_zips(pwsid, *systems[pwsid])
        ]
        + make_service_zips("unsampled", "10001", "90001"),
    )
    assert_same_rows(
        propagate_states(inputs.summary, inputs.prefixes).where("zip3 > '300'"),
        [("400", "AL", 1), ("500", "NY", 1), ("900", None, None), ("901", None, None)],
    )


def test_many_unknown_contaminants_in_one_sample_do_not_affect_mixture_reports(
    spark, odd_dir
):
    inputs = Inputs(spark, odd_dir)
    sample = (
        inputs.readings.dropna(subset=["pwsid", "sample_id"]).orderBy("seq").limit(1)
    )
    unknown_df = sample.withColumn(
        "contaminant", F.expr("explode(sequence(1, 50000))")
    ).withColumns(
        {
            "contaminant": F.col("contaminant").cast("string"),
            "analytical_results_sign": F.lit("<"),
        }
    )
    find_gaps = partial(find_panel_gaps, contaminants=inputs.contaminants)
    for report in (cooccurrence, frequent_sets, find_gaps):
        assert_same_rows(
            report(inputs.readings.union(unknown_df)), report(inputs.readings)
        )


def test_area_table_plan_avoids_python_udfs_cross_joins_and_free_text_columns(
    spark, sample_dir
):
    plan = explain_plan(Inputs(spark, sample_dir).area_table)
    for forbidden in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "remark",
        "other_text",
    ):
        assert forbidden not in plan
    assert (
        plan.count("survey_answers.parquet") == plan.count("water_systems.parquet") == 1
    )


@pytest.mark.parametrize(
    "name", ["area_table", "system_table", "row_attrition", "detection_ranking"]
)
def test_query_scans_readings_once_across_all_jobs(spark, odd_dir, monkeypatch, name):
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def spy_write(df: DataFrame):
        plans.append(explain_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    getattr(cleaning, name)(spark, odd_dir).write.format("noop").mode("append").save()
    assert "".join(plans).count("readings.parquet") == 1


def test_reports_do_not_scan_unused_tables(spark, sample_dir):
    assert "survey_answers" not in explain_plan(
        exposure.area_contaminant_matrix(spark, sample_dir)
    )


def test_readings_filters_are_pushed_down(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    assert "PushedFilters: [In(contaminant" in explain_plan(inputs.common_readings)
    assert "PushedFilters: [Not(EqualNullSafe(analytical_results_sign" in explain_plan(
        inputs.detections
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "10, Partial" in explain_plan(
        exposure.top_systems_by_state(spark, sample_dir)
    )
