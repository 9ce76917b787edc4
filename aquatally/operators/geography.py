"""Map systems to their service areas and resolve state codes from systems in the same prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.functions.places import is_region_code, zip3, zip5
from aquatally.operators.joins import join_lookup


def get_listed_prefixes(service_zips: DataFrame) -> DataFrame:
    """Return distinct pairs of ``pwsid`` and ``zip3``, which is null for a missing ZIP code."""
    return (
        service_zips.dropna(subset="pwsid")
        .select("pwsid", zip3().alias("zip3"))
        .distinct()
    )


def get_served_prefixes(service_zips: DataFrame) -> DataFrame:
    """Return distinct pairs of ``pwsid`` and non-null ``zip3``."""
    return get_listed_prefixes(service_zips).dropna()


def get_served_zips(service_zips: DataFrame) -> DataFrame:
    """Return distinct pairs of ``pwsid`` and valid ``zip5`` (at most 99,999 per system)."""
    return service_zips.select("pwsid", zip5().alias("zip5")).dropna().distinct()


def resolve_prefix_states(summary: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``prefix_state`` of each ZIP prefix.

    This is the alphabetically first state reported in the prefix, regardless of frequency.
    Numeric region codes are ignored.
    """
    system_states = (
        summary.filter(~is_region_code())
        .groupBy("pwsid")
        .agg(F.min("state").alias("state"))
    )
    return (
        system_states.join(prefixes, "pwsid")
        .groupBy("zip3")
        .agg(F.min("state").alias("prefix_state"))
    )


def fan_out_to_prefixes(
    summary: DataFrame, prefixes: DataFrame, keep_unplaced: bool = False
) -> DataFrame:
    """Join each summary row to every ZIP prefix that its system serves.

    Counts are repeated in full for each prefix, so they are not additive across prefixes.
    """
    return summary.join(prefixes, "pwsid", "left" if keep_unplaced else "inner")


def assign_locations(
    summary: DataFrame,
    prefixes: DataFrame,
    keep_unplaced: bool = False,
    states: DataFrame | None = None,
) -> DataFrame:
    """Fan the summary out to prefixes, replacing numeric region codes with the prefix state or null.

    States are joined to the prefix table to avoid shuffling the much larger summary on ``zip3``,
    which one city can skew. Pass ``states`` to reuse the output of :func:`resolve_prefix_states`.
    """
    states = resolve_prefix_states(summary, prefixes) if states is None else states
    prefixes_with_state = join_lookup(prefixes, states, ["zip3"], "left")
    resolved_state = F.when(is_region_code(), F.col("prefix_state")).otherwise(
        F.col("state")
    )
    located_rows = fan_out_to_prefixes(summary, prefixes_with_state, keep_unplaced)
    return located_rows.withColumn("state", resolved_state).drop("prefix_state")
