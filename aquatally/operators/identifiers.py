"""Match readings with a missing or malformed system ID to a registered system."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.operators.joins import join_lookup
from aquatally.sources.schemas import SAMPLE_KEY
from aquatally.workspace import materialize


def recover_identifiers(readings: DataFrame, water_systems: DataFrame) -> DataFrame:
    """Return one row per reading with a null or unregistered ``pwsid``, and its recovery ``outcome``.

    A non-null ID is recovered (``spelling``) if exactly one registered ID matches it ignoring case
    and surrounding spaces. A null ID is recovered (``sample``) if the sample's other readings
    resolve to exactly one registered system. Unmatched or ambiguous IDs stay ``unresolved``.
    """
    registered_ids = water_systems.select("pwsid").dropna().distinct()
    normalized_ids = registered_ids.groupBy(_normalize_pwsid()).agg(
        _unique_value_or_null("pwsid").alias("respelled")
    )
    # Resolve IDs per distinct system and sample, then join only the unmatched ones to readings.
    samples = readings.select(*SAMPLE_KEY).distinct().select("*", _normalize_pwsid())
    samples = join_lookup(
        samples, registered_ids.withColumn("exact", F.col("pwsid")), ["pwsid"], "left"
    )
    samples = materialize(join_lookup(samples, normalized_ids, ["plain_form"], "left"))
    pwsid_by_sample = (
        samples.dropna(subset="sample_id")
        .groupBy("sample_id")
        .agg(_unique_value_or_null(F.coalesce("exact", "respelled")).alias("owner"))
    )
    unmatched_samples = join_lookup(
        samples.filter("exact IS NULL"), pwsid_by_sample, ["sample_id"], "left"
    )
    recovered_pwsid = F.expr("IF(pwsid IS NULL, owner, respelled)")
    outcome = F.when(recovered_pwsid.isNull(), "unresolved").when(
        F.isnull("pwsid"), "sample"
    )
    recovery_results = unmatched_samples.select(
        *SAMPLE_KEY,
        recovered_pwsid.alias("recovered_pwsid"),
        outcome.otherwise("spelling").alias("outcome"),
    )
    return join_lookup(
        readings.select("seq", *SAMPLE_KEY), materialize(recovery_results), SAMPLE_KEY
    )


def apply_recovered_identifiers(
    readings: DataFrame, recovery_results: DataFrame
) -> DataFrame:
    """Return each reading once, replacing ``pwsid`` where :func:`recover_identifiers` found one."""
    joined = readings.join(
        recovery_results.select("seq", "recovered_pwsid").dropna(), "seq", "left"
    )
    return joined.withColumn("pwsid", F.coalesce("recovered_pwsid", "pwsid"))[
        readings.columns
    ]


def _normalize_pwsid() -> Column:
    return F.translate(F.trim("pwsid"), ascii_lowercase, ascii_uppercase).alias(
        "plain_form"
    )


def _unique_value_or_null(column: Column | str) -> Column:
    """Aggregate to the group's value if it has exactly one distinct non-null value, else null."""
    return F.when(F.min(column) == F.max(column), F.min(column))
