"""Raking (iterative proportional fitting) to make sampled systems representative of the registry."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION
from aquatally.functions.places import size_class
from aquatally.functions.values import parse_number
from aquatally.operators.comparisons import get_sampled_systems
from aquatally.operators.joins import join_lookup
from aquatally.workspace import collect_if_small, materialize, release_materialized

MARGINS = ("state_code", "gw_sw_code", "size_class")

# Maximum number of cells (category combinations) to rake in memory on the driver.
MAX_LOCAL_CELLS = 20_000


def rake_weights(
    readings: DataFrame,
    water_systems: DataFrame,
    passes: int = 20,
    max_local_cells: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Weight sampled systems to match registry counts by state, then water source, then size.

    Systems with the same three categories get the same weight, so Spark first aggregates them
    into cells. Real data has a few hundred cells regardless of the number of systems, and these
    are raked on the driver. Above ``max_local_cells``, raking runs in Spark instead.
    """
    sampling_frame = (
        water_systems.dropna(subset="pwsid")
        .groupBy("pwsid")
        .agg(
            F.max(parse_number("population_served_count")).alias(POPULATION),
            F.min("state_code").alias("state_code"),
            F.min("gw_sw_code").alias("gw_sw_code"),
        )
    )
    systems = materialize(
        sampling_frame.where(F.col(POPULATION) > 0)
        .withColumn("size_class", size_class())
        .join(
            get_sampled_systems(readings).withColumn("sampled", F.lit(True)),
            "pwsid",
            "left",
        )
    )
    cells = systems.groupBy(*MARGINS).agg(
        F.count("*").alias("num_frame"),
        F.count("sampled").alias("num_sampled"),
        F.when(F.count("sampled") > 0, 1.0).alias("weight"),
    )
    local_cells = collect_if_small(cells, max_local_cells)
    if local_cells is None:
        raked = _rake_with_spark(cells, passes)
    else:
        raked = cells.sparkSession.createDataFrame(
            _rake_in_memory(local_cells, passes), cells.schema
        )
    return join_lookup(systems.where("sampled"), raked, MARGINS).select(
        "pwsid", *MARGINS, "weight"
    )


def _rake_in_memory(cells: pa.Table, passes: int) -> pa.Table:
    cells_pdf = cells.to_pandas()
    for margin in MARGINS * passes:
        weighted = cells_pdf.assign(
            total=cells_pdf["weight"] * cells_pdf["num_sampled"]
        )
        margin_totals = weighted.groupby(margin, dropna=False)[
            ["num_frame", "total"]
        ].transform("sum")
        cells_pdf["weight"] *= margin_totals["num_frame"] / margin_totals["total"]
    return pa.Table.from_pandas(cells_pdf, cells.schema)


def _rake_with_spark(cells: DataFrame, passes: int) -> DataFrame:
    factor = F.try_divide(
        F.sum("num_frame"), F.sum(F.col("weight") * F.col("num_sampled"))
    )
    for margin in MARGINS * passes:
        scaled = join_lookup(
            cells, cells.groupBy(margin).agg(factor.alias("factor")), [margin]
        )
        scaled = scaled.withColumn("weight", F.expr("weight * factor")).drop("factor")
        previous, cells = cells, materialize(scaled)
        release_materialized(previous)
    return cells
