"""Roll up water systems to areas: population-weighted metrics per ZIP prefix and contaminant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION
from aquatally.functions.answers import combined_answer
from aquatally.operators.answers import with_packed_features
from aquatally.operators.registry import aggregate_by_water_source
from aquatally.sources.schemas import AREA_KEY, AREA_TABLE
from aquatally.vocabulary import COMMON_CONTAMINANTS, SOURCE_COLUMNS

_METRIC_COLUMNS = ("mean_concentration", "max_concentration", "detection_rate")
_MODE_COLUMNS = ("state", "water_source_type")

# Inputs to the published weighted means. Nulls become NaN so that they propagate through sums.
_MEAN_INPUT_EXPRS = {
    **{name: f"coalesce({name}, double('NaN'))" for name in _METRIC_COLUMNS},
    **{
        name: f"bit_get(sources, {bit_index})"
        for bit_index, name in enumerate(SOURCE_COLUMNS)
    },
}

# A system's contribution to each of its area's totals.
_SUM_INPUT_EXPRS = {
    **{name: f"{expr} * {POPULATION}" for name, expr in _MEAN_INPUT_EXPRS.items()},
    "num_samples": "num_samples * num_entries",
    "num_detections": "num_detections * num_entries",
    "num_systems": "int(counts_system)",
    **{name: name for name in ("num_entries", POPULATION, "service_connections")},
}


def roll_up_to_areas(
    system_rows: DataFrame, features: DataFrame, water_systems: DataFrame
) -> DataFrame:
    """Build the area table from the published rows and the systems' packed answer features.

    A system contributes its full population to every prefix it serves, once per registry row;
    systems without a positive population are excluded. A weighted mean is null if any system's
    value is null, and ``max_concentration`` is the weighted mean of the systems' maxima. The
    reporting limit and unit come from the system with the lowest id.

    Rows are pre-aggregated by area, state and water source. This leaves only a few rows for even
    the largest area, from which the most frequent state and water source are then computed.
    """
    systems = with_packed_features(system_rows, features).join(
        aggregate_by_water_source(water_systems), "pwsid"
    )
    shared_aggs = [
        combined_answer("prior_pfas").alias("prior_pfas"),
        combined_answer("known_pfas_sources").alias("known_pfas_sources"),
        F.max("has_pfas_treatment").alias("has_pfas_treatment"),
        F.min("first_system").alias("first_system"),
    ]
    partial_aggregates = (
        systems.withColumn("first_system", F.struct("pwsid", "mrl", "units"))
        .groupBy(*AREA_KEY, *_MODE_COLUMNS)
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _SUM_INPUT_EXPRS.items()
            ),
            *shared_aggs,
        )
    )
    areas = (
        partial_aggregates.repartition(*AREA_KEY)
        .withColumns(
            {f"{name}_votes": _value_frequency(name) for name in _MODE_COLUMNS}
        )
        .groupBy(*AREA_KEY)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in _SUM_INPUT_EXPRS),
            *shared_aggs,
            *map(_most_frequent_value, _MODE_COLUMNS),
        )
    )
    return areas.selectExpr(
        *(f"{_output_column_expr(name)} AS {name}" for name in AREA_TABLE.names)
    )


def _output_column_expr(name: str) -> str:
    if name in _MEAN_INPUT_EXPRS:
        return f"nanvl({name} / {POPULATION}, NULL)"
    return f"first_system.{name}" if name in ("mrl", "units") else name


def _value_frequency(name: str) -> Column:
    return F.sum("num_entries").over(Window.partitionBy(*AREA_KEY, name))


def _most_frequent_value(name: str) -> Column:
    sort_key = F.struct(-F.col(f"{name}_votes"), name)
    return F.min_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)


def build_contaminant_matrix(area_table: DataFrame) -> DataFrame:
    """Pivot to one row per prefix, with a mean concentration column per common contaminant."""
    contaminant = F.col("contaminant")
    mean = F.col("mean_concentration")
    is_common = contaminant.isin(*COMMON_CONTAMINANTS)
    return area_table.groupBy("zip3").agg(
        *(
            F.max(F.when(contaminant == name, mean)).alias(f"mean_{name.lower()}")
            for name in COMMON_CONTAMINANTS
        ),
        F.count(F.when(is_common, mean)).alias("num_measured"),
        F.sum(F.when(is_common, mean)).alias("total_concentration"),
        F.count_if(is_common & (F.col("num_detections") > 0)).alias("num_detected"),
    )
