"""Apply late-arriving lab revisions (updates, inserts and deletes) to readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.values import is_one_of
from aquatally.operators.joins import join_lookup
from aquatally.sources.schemas import AREA_KEY, RESULT_COLUMNS, RESULT_KEY
from aquatally.sources.versioned import DELETED_COLUMN

UPSERT, DELETE = "upsert", "delete"

# Floating-point sums vary between runs, so relative differences within this tolerance are ignored.
_ROUNDING_TOLERANCE = 1e-12


def rejection_reason() -> Column:
    """Return the reason a revision cannot be applied, or null if it is valid."""
    return F.when(F.isnull("sample_id") | F.isnull("contaminant"), "missing_key").when(
        ~is_one_of("revision_kind", (UPSERT, DELETE)), "unknown_kind"
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision per sample and contaminant; null timestamps sort oldest."""
    latest = F.max_by(
        F.struct(*revisions.columns), F.struct("revised_at", "revision_id")
    )
    valid_revisions = revisions.filter(rejection_reason().isNull())
    return (
        valid_revisions.groupBy(*RESULT_KEY)
        .agg(latest.alias("latest"))
        .select("latest.*")
    )


def get_superseding_revisions(
    revisions: DataFrame, applied_revisions: DataFrame
) -> DataFrame:
    """Return the latest revision per key, if it is newer than any already applied to that key."""
    version = F.struct("revised_at", "revision_id")
    applied_versions = applied_revisions.select(
        *RESULT_KEY, version.alias("applied_at")
    )
    joined = get_latest_revisions(revisions).join(
        applied_versions, list(RESULT_KEY), "left"
    )
    newer_revisions = joined.filter(
        F.isnull("applied_at") | (version > F.col("applied_at"))
    )
    return newer_revisions.select(*revisions.columns)


def apply_revisions(readings: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``latest_revisions`` and record each row's ``origin``."""
    unchanged = join_lookup(
        readings, latest_revisions.select(*RESULT_KEY), RESULT_KEY, "left_anti"
    )
    upserts = latest_revisions.filter(F.col("revision_kind") == UPSERT)
    return unchanged.selectExpr(
        "'reading' AS origin", "seq AS origin_id", *RESULT_COLUMNS
    ).union(
        upserts.selectExpr(
            "'revision' AS origin", "revision_id AS origin_id", *RESULT_COLUMNS
        )
    )


def compute_changeset(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_df`` into ``new_df``."""
    value_types = {
        name: data_type for name, data_type in new_df.dtypes if name not in keys
    }

    def format_columns(side: str, select_doubles: bool) -> str:
        names = (
            name
            for name, data_type in value_types.items()
            if (data_type == "double") == select_doubles
        )
        return ", ".join(f"{side}.{name}" for name in names)

    exact_match_sql = f"struct({format_columns('old', False)}) <=> struct({format_columns('new', False)})"
    within_tolerance_sql = f"""zip_with(
        array({format_columns("old", True)}), array({format_columns("new", True)}),
        (a, b) -> a <=> b OR (abs(a - b) <= abs(a) * {_ROUNDING_TOLERANCE}) IS TRUE)"""
    return (
        _join_old_and_new(old_df, new_df, keys)
        .filter(
            f"old IS NULL OR new IS NULL OR NOT {exact_match_sql} OR array_contains({within_tolerance_sql}, false)"
        )
        .selectExpr(*keys, "new.*", f"new IS NULL AS {DELETED_COLUMN}")
    )


def compare_area_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare the main metrics of two area tables side by side, flagging added and removed rows."""
    metrics = ("num_systems", "num_samples", "num_detections", "mean_concentration")
    presence = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("both")
    )
    joined = _join_old_and_new(old_df, new_df.select(*AREA_KEY, *metrics), AREA_KEY)
    return joined.select(
        *AREA_KEY,
        presence.alias("presence"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in metrics
            for side in ("old", "new")
        ),
    )


def _join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    value_columns_sql = ", ".join(name for name in new_df.columns if name not in keys)
    return old_df.selectExpr(*keys, f"struct({value_columns_sql}) AS old").join(
        new_df.selectExpr(*keys, f"struct({value_columns_sql}) AS new"),
        list(keys),
        "full",
    )
