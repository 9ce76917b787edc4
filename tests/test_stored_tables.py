"""Stored tables apply each change exactly once, regardless of batching or where a run fails."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquatally.jobs.revise import AreaStore, ReadingStore
from aquatally.operators.exclusions import ExclusionRules
from aquatally.operators.revisions import compare_area_tables
from aquatally.plans import history_sql
from aquatally.plans.cleaning import filter_low_detection
from aquatally.plans.inputs import Inputs
from aquatally.plans.quality import validate_readings
from aquatally.sources import folders
from aquatally.sources.versioned import VersionedTable
from aquatally.workspace import materialize, release_materialized, get_shared_folder
from tests.compare import assert_matches_sql, assert_same_rows
from tests.data import reading, registered, revision, make_service_zips
from tests.faults import SimulatedCrash, stopping_before_commit

SCHEMA = StructType().add("name", "string").add("amount", "long")


def area_store(inputs: Inputs, folder: Path) -> AreaStore:
    tables = (
        inputs.readings,
        inputs.service_zips,
        inputs.answers,
        inputs.water_systems,
    )
    return AreaStore(str(folder), *tables, inputs.rules)


def test_upserts_deletions_replays_and_snapshots(spark, tmp_path):
    def make_changes(*rows: tuple):
        return spark.createDataFrame(rows, "name string, amount long, _deleted boolean")

    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"], snapshot_every=2)
    assert table.read().isEmpty() and table.latest_version() is None
    table.commit(make_changes(("a", 1, False), ("b", 1, False)))
    table.commit(make_changes(("a", 2, False), ("c", 2, False)))
    table.commit(make_changes(("a", 99, False)), version=1)
    table.commit(make_changes(("b", None, True)))
    assert all("snapshot" in path for path in table.read().inputFiles())
    table.commit(make_changes(("c", 4, False)))

    assert_same_rows(table.read(), [("a", 2), ("c", 4)])
    assert_same_rows(table.read(as_of=1), [("a", 2), ("b", 1), ("c", 2)])
    assert_same_rows(table.changes_from(2), [("c", 4)])


def test_compacts_appends_and_rejects_stale_versions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), spark.range(0).schema, snapshot_every=3
    )
    for version in range(8):
        table.commit(spark.range(version, version + 1, numPartitions=1))
    assert_same_rows(table.read(), spark.range(8))
    assert_same_rows(table.read(as_of=3), spark.range(4))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    with pytest.raises(ValueError, match="cannot go back"):
        table.commit(spark.range(1), version=0)


def test_commit_does_not_list_full_history(spark, tmp_path):
    for generation in range(3_000):
        commits_dir = tmp_path / "commits" / str(generation)
        commits_dir.mkdir(parents=True)
        (commits_dir / f"{16 * generation:012d}-snapshot-0").touch()
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    with mock.patch.object(
        folders, "list_names", wraps=folders.list_names
    ) as list_names_spy:
        table.commit(spark.range(1))
    listed_dirs = [Path(call.args[1]).name for call in list_names_spy.call_args_list]
    assert len(listed_dirs) < 30 and "commits" not in listed_dirs
    assert table.latest_version() == 16 * 2_999 + 1


def test_stores_reject_different_source_readings(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    filtered_inputs = Inputs(spark, odd_dir)
    filtered_inputs.readings = inputs.readings.filter("seq > 0")
    ReadingStore(spark, str(tmp_path / "readings")).load(inputs.readings)
    area_store(inputs, tmp_path / "areas").build()
    area_store(inputs, tmp_path / "areas").build()
    with pytest.raises(ValueError, match="use a new folder"):
        ReadingStore(spark, str(tmp_path / "readings")).load(filtered_inputs.readings)
    with pytest.raises(ValueError, match="use a new folder"):
        area_store(filtered_inputs, tmp_path / "areas").build()


def test_refresh_updates_indirectly_affected_areas(make_inputs, tmp_path):
    inputs = make_inputs(
        readings=[
            *(reading("A", name, 1.0) for name in ("PFOA", "PFOS")),
            *(reading("coded", name, 1.0, state="01") for name in ("PFBA", "PFBS")),
            reading("incomplete", "PFOA", 1.0),
        ],
        service_zips=make_service_zips("A", "10001")
        + make_service_zips("coded", "10002")
        + make_service_zips("incomplete", "200"),
        water_systems=[registered(pwsid, "10") for pwsid in ("coded", "incomplete")],
        reading_revisions=[
            revision(1, "upsert", 1, reading("A", "PFOA", 1.0, state="CT")),
            revision(2, "upsert", 1, reading("incomplete", "PFOS", 1.0)),
        ],
    )
    inputs.rules = ExclusionRules(panel_size=2)
    store = area_store(inputs, tmp_path)
    store.refresh(inputs.table("reading_revisions"))
    repaired_rows = [("100", name, "CT") for name in ("PFBA", "PFBS")]
    full_panel_rows = [("200", name, "NY") for name in ("PFOA", "PFOS")]
    assert_same_rows(
        store.areas.read()["zip3", "contaminant", "state"],
        repaired_rows + full_panel_rows,
    )


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "rows"), SCHEMA)
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    with stopping_before_commit("rows"), pytest.raises(SimulatedCrash):
        table.commit(df)
    assert table.read().isEmpty()
    table.commit(df)
    assert_same_rows(table.read(), [("a", 1)])


def test_overlapping_batches_with_crash_match_single_merge(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    store = ReadingStore(spark, str(tmp_path))
    revisions = inputs.table("reading_revisions")
    store.load(inputs.readings)
    store.merge(revisions.filter("revision_id >= 60"))
    with stopping_before_commit("revisions"), pytest.raises(SimulatedCrash):
        store.merge(revisions.filter("revision_id < 80"))
    store.load(inputs.readings)
    store.merge(revisions.filter("revision_id < 80"))

    assert_matches_sql(store.read(), odd_dir, history_sql.MERGE_READING_REVISIONS_SQL)
    is_valid = F.expr(
        "revision_kind IN ('upsert', 'delete') AND sample_id || contaminant IS NOT NULL"
    )
    invalid_df = revisions.filter(~is_valid.eqNullSafe(True)).distinct()
    assert_same_rows(store.ledger.quarantine.read().drop("reason"), invalid_df)


def test_interrupted_refreshes_match_full_rebuild(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    store = area_store(inputs, tmp_path)
    revisions = inputs.table("reading_revisions")
    store.build()
    for table_name, predicate in {
        "summaries": "revision_id >= 100",
        "areas": "revision_id < 40",
    }.items():
        with stopping_before_commit(table_name), pytest.raises(SimulatedCrash):
            store.refresh(revisions.filter(predicate))
    store.refresh(revisions.filter("revision_id BETWEEN 40 AND 99"))
    assert_matches_sql(store.areas.read(), odd_dir, history_sql.REVISED_AREA_TABLE_SQL)

    store.refresh(revisions)
    assert store.areas.changes_from(store.areas.latest_version()).isEmpty()


def test_reassigning_result_to_another_system_updates_both_areas(make_inputs, tmp_path):
    inputs = make_inputs(
        readings=[reading("A", "PFOA", 1.0, sample_id="s")],
        service_zips=make_service_zips("A", "10001")
        + make_service_zips("B", "20001")
        + make_service_zips("C", "30001"),
        water_systems=[registered(pwsid, "10") for pwsid in "ABC"],
        reading_revisions=[
            revision(1, "upsert", 1, reading("B", "PFOA", 2.0, sample_id="s")),
            revision(2, "upsert", 2, reading("C", "PFOA", 3.0, sample_id="s")),
        ],
    )
    store = area_store(inputs, tmp_path)
    for revision_id, expected_row in {1: ("200", 2.0), 2: ("300", 3.0)}.items():
        store.refresh(
            inputs.table("reading_revisions").filter(
                F.col("revision_id") == revision_id
            )
        )
        assert_same_rows(
            store.areas.read().select("zip3", "mean_concentration"), [expected_row]
        )
    diff_df = compare_area_tables(store.areas.read(as_of=0), store.areas.read())
    assert_same_rows(
        diff_df.select("zip3", "presence"), [("100", "removed"), ("300", "added")]
    )


def test_validation_stores_every_reading_exactly_once(spark, odd_dir, tmp_path):
    violations_df = validate_readings(spark, odd_dir, str(tmp_path))
    passed_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/checked_readings/outcome={outcome}")
        for outcome in ("passed", "quarantined")
    )
    assert_same_rows(
        quarantined_df.select("seq"), violations_df.select("seq").distinct()
    )
    stored_df = passed_df.union(quarantined_df).drop("broken_rules")
    assert_same_rows(stored_df, Inputs(spark, odd_dir).readings)


def test_stores_only_frequently_detected_contaminants(spark, sample_dir, tmp_path):
    flagged_df = filter_low_detection(spark, sample_dir, str(tmp_path))
    assert flagged_df.select("kept").distinct().count() == 2
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/often_detected"), flagged_df.filter("kept")
    )


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cleanup_removes_only_results_materialized_by_current_run(spark, tmp_path):
    materialized_df = materialize(spark.range(1, numPartitions=1))
    (path,) = materialized_df.inputFiles()
    release_materialized(spark.read.parquet(path))
    assert folders.exists(spark, path)
    release_materialized(materialized_df)
    assert not folders.exists(spark, path)
    with pytest.raises(PermissionError):
        folders.remove_temp_subfolder(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
