"""Current and historical populations served, from the water system registry.

A system can have any number of registry rows, so wherever the result allows it, the registry is
aggregated per system before it is joined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION, sum_or_zero
from aquatally.functions.values import parse_number


def _registry_value_columns() -> list[Column]:
    return [
        parse_number("population_served_count").alias(POPULATION),
        F.col("gw_sw_code").alias("water_source_type"),
        parse_number("service_connections_count").alias("service_connections"),
    ]


def parse_registry_numbers(water_systems: DataFrame) -> DataFrame:
    """Parse the counts in every registry row as numbers; unparseable values become null."""
    has_weight = F.coalesce(F.col(POPULATION) > 0, F.lit(False))
    return water_systems.select("pwsid", *_registry_value_columns()).withColumn(
        "has_weight", has_weight
    )


def join_registry_entries(df: DataFrame, water_systems: DataFrame) -> DataFrame:
    """Left join each row to all registry rows of its system."""
    return df.join(
        water_systems.select("pwsid", *_registry_value_columns()), "pwsid", "left"
    )


def filter_populated_entries(water_systems: DataFrame) -> DataFrame:
    """Keep registry rows with a system id and a positive population, adding the parsed columns."""
    entries = water_systems.dropna(subset="pwsid").select(
        "*", *_registry_value_columns()
    )
    return entries.filter(F.col(POPULATION) > 0)


def get_max_populations(water_systems: DataFrame) -> DataFrame:
    """Return each system's maximum population, which duplicate registry rows do not inflate."""
    entries = filter_populated_entries(water_systems)
    return entries.groupBy("pwsid").agg(F.max(POPULATION).alias(POPULATION))


def get_summed_populations(water_systems: DataFrame) -> DataFrame:
    """Sum each system's population over its registry rows, giving its weight in the area table."""
    entries = filter_populated_entries(water_systems)
    return entries.groupBy("pwsid").agg(F.sum(POPULATION).alias(POPULATION))


def aggregate_by_water_source(water_systems: DataFrame) -> DataFrame:
    """Aggregate registry rows with a positive population by system and water source.

    ``counts_system`` flags exactly one row per system, so that each system is counted once.
    """
    totals = (
        filter_populated_entries(water_systems)
        .groupBy("pwsid", "water_source_type")
        .agg(
            F.count("*").alias("num_entries"),
            F.sum(POPULATION).alias(POPULATION),
            sum_or_zero("service_connections").alias("service_connections"),
        )
    )
    system_window = Window.partitionBy("pwsid").orderBy("water_source_type")
    return totals.withColumn("counts_system", F.row_number().over(system_window) == 1)


def build_validity_periods(filings: DataFrame) -> DataFrame:
    """Build contiguous validity periods (SCD Type 2) from each system's dated filings.

    Filings are deduplicated to the latest per day, so windows hold at most one row per date.
    """
    daily_filings = (
        filings.dropna(subset=["pwsid", "effective_date"])
        .groupBy("pwsid", F.col("effective_date").alias("valid_from"))
        .agg(F.max_by(F.struct(*_registry_value_columns()), "seq").alias("filed"))
    )
    system_window = Window.partitionBy("pwsid").orderBy("valid_from")
    has_changed = ~F.col("filed").eqNullSafe(F.lag("filed").over(system_window))
    return (
        daily_filings.withColumn("starts_period", has_changed)
        .filter("starts_period")
        .select(
            "pwsid",
            "valid_from",
            F.lead("valid_from").over(system_window).alias("valid_to"),
            F.row_number().over(system_window).cast("long").alias("version_number"),
            "filed.*",
        )
    )
