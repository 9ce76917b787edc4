"""Tests for invariants that the published tables must satisfy for any input."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.functions.values import parse_number
from aquatally.plans.inputs import Inputs
from aquatally.sources.schemas import AREA_KEY, SYSTEM_KEY
from aquatally.vocabulary import SOURCE_COLUMNS
from aquatally.workspace import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def areas(spark, odd_dir) -> DataFrame:
    return materialize(Inputs(spark, odd_dir).area_table)


def test_keys_are_unique_and_shares_are_between_0_and_1(areas):
    assert areas.select(*AREA_KEY).distinct().count() == areas.count() > 0
    shares = areas.select("detection_rate", *SOURCE_COLUMNS).toPandas().to_numpy()
    assert shares.min() == 0 and shares.max() == 1


def test_joining_survey_answers_preserves_rows(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    assert_same_rows(inputs.system_table[SYSTEM_KEY], inputs.system_rows[SYSTEM_KEY])


def test_areas_ignore_row_order_partitioning_and_duplicate_zips_and_answers(
    spark, odd_dir, areas
):
    inputs = Inputs(spark, odd_dir)
    duplicate_answers = inputs.answers.withColumn("seq", F.col("seq") + 1_000_000)
    inputs.readings = inputs.readings.repartition(7)
    inputs.service_zips = inputs.service_zips.union(inputs.service_zips)
    inputs.answers = duplicate_answers.union(inputs.answers).repartition(5)
    inputs.water_systems = inputs.water_systems.repartition(3)
    assert_same_rows(inputs.area_table, areas)


def test_scaling_all_populations_changes_only_population_served(spark, odd_dir, areas):
    inputs = Inputs(spark, odd_dir)
    column = "population_served_count"
    scaled_population = (parse_number(column) * 3).cast("string")
    inputs.water_systems = inputs.water_systems.withColumn(column, scaled_population)
    expected = areas.withColumn("population_served", F.col("population_served") * 3)
    assert_same_rows(inputs.area_table, expected)
