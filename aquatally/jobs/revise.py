"""Merge revisions into stored readings and incrementally maintain the area table."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquatally.operators.answers import build_packed_features
from aquatally.operators.exclusions import (
    STANDARD_RULES,
    ExclusionRules,
    apply_exclusion_rules,
)
from aquatally.operators.geography import (
    assign_locations,
    resolve_prefix_states,
    get_served_prefixes,
)
from aquatally.operators.joins import join_lookup
from aquatally.operators.revisions import (
    apply_revisions,
    compute_changeset,
    rejection_reason,
    get_superseding_revisions,
)
from aquatally.operators.rollup import roll_up_to_areas
from aquatally.operators.summaries import summarize_readings
from aquatally.sources.origins import content_digest, validate_input_identity
from aquatally.sources.schemas import (
    AREA_KEY,
    AREA_TABLE,
    READING_REVISIONS,
    READINGS,
    RESULT_COLUMNS,
    RESULT_KEY,
    SUMMARY,
    SUMMARY_KEY,
    select_fields,
)
from aquatally.sources.versioned import DELETED_COLUMN, VersionedTable
from aquatally.workspace import materialize, release_materialized, run_concurrently


class RevisionLedger:
    """Track the current revision per sample and contaminant, and quarantine invalid revisions.

    Withdrawals are retained as tombstones, so a late-arriving older correction cannot restore a
    result. The final state is therefore independent of arrival order and batching.
    """

    def __init__(self, spark: SparkSession, folder: str):
        quarantine_schema = StructType(list(READING_REVISIONS)).add("reason", "string")
        self.in_force = VersionedTable(
            spark, f"{folder}/revisions", READING_REVISIONS, RESULT_KEY
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", quarantine_schema, ["revision_id"]
        )

    def record(self, revisions: DataFrame) -> None:
        """Upsert a batch of revisions. Idempotent, including after an interrupted run."""
        validated = revisions.withColumn("reason", rejection_reason())
        run_concurrently(
            revisions.sparkSession,
            lambda: self.quarantine.commit(
                validated.dropna(subset="reason").distinct()
            ),
            lambda: self.in_force.commit(
                get_superseding_revisions(revisions, self.in_force.read())
            ),
        )


class ReadingStore:
    """A merge-on-read table of readings and their revisions.

    A merge writes only the revised results, which are applied to the original rows at read time.
    Merge cost scales with the batch size, whereas a full rewrite would scale with the table size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = select_fields(READINGS, "seq", *RESULT_COLUMNS)
        self.originals = VersionedTable(spark, f"{folder}/readings", schema)
        self.ledger = RevisionLedger(spark, folder)

    def load(self, readings: DataFrame) -> None:
        """Store the original readings once; raise ``ValueError`` if different ones are stored."""
        table = self.originals
        if table.latest_version() is None:
            table.commit(readings)
        elif content_digest(readings[table.schema.names]) != content_digest(
            table.read()
        ):
            raise ValueError(
                f"{table.path} holds different readings; use a new folder."
            )

    def merge(self, revisions: DataFrame) -> None:
        """Merge a batch of revisions and quarantine the invalid ones."""
        self.ledger.record(revisions)

    def read(self) -> DataFrame:
        """Return the current readings, each with its ``origin`` and ``origin_id``."""
        return apply_revisions(self.originals.read(), self.ledger.in_force.read())


class AreaStore:
    """Incrementally maintain the area table and the summaries it is rolled up from.

    Only the summaries affected by a revision, and the areas that depend on them, are recomputed.
    Version n + 1 of both tables reflects the ledger up to its version n, and version 0 is the
    baseline before any revision.
    """

    def __init__(
        self,
        folder: str,
        readings: DataFrame,
        service_zips: DataFrame,
        answers: DataFrame,
        water_systems: DataFrame,
        rules: ExclusionRules = STANDARD_RULES,
    ):
        spark = readings.sparkSession
        self.ledger = RevisionLedger(spark, folder)
        self.summaries = VersionedTable(
            spark, f"{folder}/summaries", SUMMARY, SUMMARY_KEY
        )
        self.areas = VersionedTable(spark, f"{folder}/areas", AREA_TABLE, AREA_KEY)
        self._folder = folder
        self._readings = readings.select("seq", *RESULT_COLUMNS)
        self._prefixes = get_served_prefixes(service_zips)
        self._features = build_packed_features(answers)
        self._water_systems = water_systems
        self._rules = rules
        self._is_built = False

    def build(self) -> None:
        """Build any missing baseline tables from the original readings.

        Fails if an earlier run built the tables from different inputs or rules.
        """
        if self._is_built:
            return
        spark = self.areas.spark
        self._prefixes, self._features = run_concurrently(
            spark,
            *(partial(materialize, df) for df in (self._prefixes, self._features)),
        )
        inputs = (self._readings, self._prefixes, self._features, self._water_systems)
        digests = run_concurrently(
            spark, *(partial(content_digest, df) for df in inputs)
        )
        fingerprint = hashlib.sha256(repr((digests, self._rules)).encode()).hexdigest()
        validate_input_identity(spark, self._folder, "tables", fingerprint)
        if self.summaries.latest_version() is None:
            self.summaries.commit(summarize_readings(self._readings))
        if self.areas.latest_version() is None:
            self.areas.commit(self._roll_up(self._published(self.summaries.read())))
        self._is_built = True

    def refresh(self, revisions: DataFrame) -> None:
        """Apply a batch of revisions and update the area table.

        Each step resumes from persisted state, so the next call completes an interrupted refresh.
        """
        self.build()
        self.ledger.record(revisions)
        self._update_summaries()
        self._update_areas()

    def _update_summaries(self) -> None:
        revision_table = self.ledger.in_force
        pending_keys = revision_table.changes_from(
            self.summaries.latest_version()
        ).select(*RESULT_KEY)
        # A result may have belonged to another system, in the original or in an earlier revision.
        columns = ["pwsid", *RESULT_KEY]
        result_systems = self._readings[columns].union(
            revision_table.changes_from(0)[columns]
        )
        revised = join_lookup(result_systems, pending_keys, RESULT_KEY, "left_semi")
        affected_keys = materialize(revised.select(*SUMMARY_KEY).dropna().distinct())

        originals = join_lookup(self._readings, affected_keys, SUMMARY_KEY, "left_semi")
        sort_key = F.struct(F.col("origin") == "revision", "origin_id")
        current = apply_revisions(originals, revision_table.read()).withColumn(
            "seq", sort_key
        )
        changes = affected_keys.join(
            summarize_readings(current), list(SUMMARY_KEY), "left"
        )
        self.summaries.commit(
            changes.withColumn(DELETED_COLUMN, F.isnull("num_samples")),
            revision_table.latest_version() + 1,
        )
        release_materialized(affected_keys)

    def _update_areas(self) -> None:
        """Recompute areas with changed summaries or a change in their prefix's resolved state."""
        version = self.areas.latest_version()
        summary = self.summaries.read()
        changed = self.summaries.changes_from(version + 1, with_deleted=True)
        # Under these optional rules, a change can cascade to rows of the same system or contaminant.
        group_rules = {
            "pwsid": self._rules.panel_size,
            "contaminant": self._rules.min_detections,
        }
        for key in (key for key, rule in group_rules.items() if rule is not None):
            changed = changed.union(
                join_lookup(summary, changed[[key]].distinct(), [key], "left_semi")
            )
        states = materialize(resolve_prefix_states(summary, self._prefixes))
        old_states = resolve_prefix_states(
            self.summaries.read(as_of=version), self._prefixes
        )
        changed_states = (
            states.union(old_states)
            .groupBy(*states.columns)
            .count()
            .filter("count = 1")
        )
        affected_prefixes = join_lookup(
            self._prefixes, changed_states, ["zip3"], "left_semi"
        )
        affected_rows = changed.join(self._prefixes, "pwsid").union(
            summary.join(affected_prefixes, "pwsid")
        )
        affected_keys = materialize(affected_rows.select(*AREA_KEY).distinct())

        filtered = self._published(summary, states)
        current = self._roll_up(
            join_lookup(filtered, affected_keys, AREA_KEY, "left_semi")
        )
        stored = self.areas.read().join(affected_keys, list(AREA_KEY), "left_semi")
        self.areas.commit(
            compute_changeset(stored, current, AREA_KEY),
            self.summaries.latest_version(),
        )
        release_materialized(states, affected_keys)

    def _published(
        self, summary: DataFrame, states: DataFrame | None = None
    ) -> DataFrame:
        return apply_exclusion_rules(
            assign_locations(summary, self._prefixes, states=states), self._rules
        )

    def _roll_up(self, filtered: DataFrame) -> DataFrame:
        return roll_up_to_areas(filtered, self._features, self._water_systems)
