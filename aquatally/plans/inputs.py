"""Input tables and intermediate DataFrames of the cleaning job, shared by the queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquatally.functions.readings import is_detection
from aquatally.operators.answers import (
    build_packed_features,
    unpack_sources,
    with_packed_features,
)
from aquatally.operators.exclusions import (
    STANDARD_RULES,
    ExclusionRules,
    apply_exclusion_rules,
)
from aquatally.operators.exposure import get_screening_levels
from aquatally.operators.geography import (
    fan_out_to_prefixes,
    assign_locations,
    get_served_prefixes,
    get_served_zips,
)
from aquatally.operators.registry import (
    get_summed_populations,
    get_max_populations,
    join_registry_entries,
)
from aquatally.operators.rollup import roll_up_to_areas
from aquatally.operators.summaries import summarize_readings
from aquatally.sources.tables import read_table
from aquatally.vocabulary import COMMON_CONTAMINANTS
from aquatally.workspace import collect_if_small, materialize

_MAX_NAMES_IN_FILTER = 1_000


@dataclass
class Inputs:
    """DataFrames for one data directory. Lazy, except that ``located`` materializes the summary.

    ``more_measures`` are extra summary aggregations that propagate through to the system table.
    """

    spark: SparkSession
    data_dir: str
    rules: ExclusionRules = STANDARD_RULES
    more_measures: Sequence[Column] = ()

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """Read an input table with missing values normalized to null."""
        return read_table(self.spark, self.data_dir, name, where)

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @cached_property
    def detections(self) -> DataFrame:
        return self.table("readings", where=is_detection())

    @cached_property
    def common_readings(self) -> DataFrame:
        return self.table(
            "readings", where=F.col("contaminant").isin(*COMMON_CONTAMINANTS)
        )

    @cached_property
    def screened_readings(self) -> DataFrame:
        """Readings with a screening level, or all readings if the IN list is too big to push down."""
        screening_levels = collect_if_small(
            get_screening_levels(self.contaminants), _MAX_NAMES_IN_FILTER
        )
        if screening_levels is None:
            return self.readings
        contaminant_names = screening_levels["contaminant"].to_pylist()
        return self.table(
            "readings", where=F.col("contaminant").isin(contaminant_names)
        )

    @cached_property
    def service_zips(self) -> DataFrame:
        return self.table("service_zips")

    @cached_property
    def answers(self) -> DataFrame:
        return self.table("survey_answers")

    @cached_property
    def water_systems(self) -> DataFrame:
        return self.table("water_systems")

    @cached_property
    def contaminants(self) -> DataFrame:
        return self.table("contaminants")

    @cached_property
    def prefixes(self) -> DataFrame:
        return get_served_prefixes(self.service_zips)

    @cached_property
    def zips(self) -> DataFrame:
        return get_served_zips(self.service_zips)

    @cached_property
    def populations(self) -> DataFrame:
        return get_max_populations(self.water_systems)

    @cached_property
    def features(self) -> DataFrame:
        return build_packed_features(self.answers)

    @cached_property
    def summary(self) -> DataFrame:
        return summarize_readings(self.readings, *self.more_measures)

    @cached_property
    def placed(self) -> DataFrame:
        """The summary joined to ZIP prefixes, without the second pass that resolves state codes."""
        return fan_out_to_prefixes(self.summary, self.prefixes)

    @cached_property
    def located(self) -> DataFrame:
        """The summary joined to ZIP prefixes, with numeric state codes resolved.

        State resolution reads the summary twice, so it is materialized to avoid rescanning readings.
        """
        return assign_locations(materialize(self.summary), self.prefixes)

    @cached_property
    def system_rows(self) -> DataFrame:
        """The system table without the survey feature columns."""
        return apply_exclusion_rules(self.located, self.rules)

    @cached_property
    def weighted_rows(self) -> DataFrame:
        """The system rows aggregated into the area table, with their population weights."""
        return self.system_rows.join(
            get_summed_populations(self.water_systems), "pwsid"
        )

    @cached_property
    def system_table(self) -> DataFrame:
        return unpack_sources(with_packed_features(self.system_rows, self.features))

    @cached_property
    def analysis_table(self) -> DataFrame:
        return join_registry_entries(self.system_table, self.water_systems)

    @cached_property
    def area_table(self) -> DataFrame:
        return roll_up_to_areas(self.system_rows, self.features, self.water_systems)
