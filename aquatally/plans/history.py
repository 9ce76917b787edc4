"""Persisted tables updated from reading revisions and registry filings."""

from pyspark.sql import DataFrame, SparkSession

from aquatally.jobs.revise import AreaStore, ReadingStore
from aquatally.operators.registry import build_validity_periods
from aquatally.operators.revisions import compare_area_tables
from aquatally.plans.inputs import Inputs
from aquatally.sources.outputs import write_table
from aquatally.workspace import resolve_output_folder


def merge_reading_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge lab revisions (upserts and deletes) into the stored readings."""
    inputs = Inputs(spark, data_dir)
    store = ReadingStore(spark, resolve_output_folder(spark, output, "reading_store"))
    store.load(inputs.readings)
    store.merge(inputs.table("reading_revisions"))
    return store.read()


def refresh_area_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored area table from the revisions and return a before/after comparison."""
    inputs = Inputs(spark, data_dir)
    store_dir = resolve_output_folder(spark, output, "area_store")
    store = AreaStore(
        store_dir,
        inputs.readings,
        inputs.service_zips,
        inputs.answers,
        inputs.water_systems,
    )
    store.refresh(inputs.table("reading_revisions"))
    return compare_area_tables(store.areas.read(as_of=0), store.areas.read())


def registry_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each system's population, water source and connections."""
    history_df = build_validity_periods(
        Inputs(spark, data_dir).table("registry_filings")
    )
    return write_table(
        history_df, resolve_output_folder(spark, output, "registry_history")
    )
