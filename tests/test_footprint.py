"""Tests that reading and writing large tables avoids unnecessary shuffles, copies and buffering."""

import csv
import gzip
import io
import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from aquatally.jobs.publish import (
    INPUT_FILES,
    export_inputs,
    load_readings,
    publish,
    read_input,
)
from aquatally.plans import cleaning
from aquatally.session import overridden
from aquatally.sources.delimited import read_delimited
from aquatally.sources.outputs import write_table
from aquatally.sources.schemas import RESULT_COLUMNS
from aquatally.workspace import get_shared_folder
from tests.compare import assert_same_rows
from tests.data import reading, registered, make_service_zips

SCHEMA = StructType().add("a", "string").add("b", "string")


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_only_multiline_records_are_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    records = [
        (str(n), "plain" if n % 100 else "one\ntwo\nthree") for n in range(2_000)
    ]
    with open(tmp_path / "input.csv", "w", newline="") as file:
        csv.writer(file).writerows([SCHEMA.names, *records])
    df = read_delimited(spark, str(tmp_path), SCHEMA)
    assert sorted(map(tuple, df.collect())) == sorted(records)
    assert 0 < count_shuffled_rows(df._jdf.queryExecution().executedPlan()) <= 60


def test_load_readings_materializes_input_once(spark, tmp_path):
    remarks = [f"note {n}" if n % 100 else "two\nlines" for n in range(2_000)]
    with open(tmp_path / "all.csv", "w", newline="") as file:
        csv.writer(file).writerows([("remark", *RESULT_COLUMNS), *zip(remarks)])
    shared_dir = Path(get_shared_folder(spark))
    existing_files = set(shared_dir.rglob("part-*.parquet"))
    df = load_readings(spark, str(tmp_path / "all.csv"), str(tmp_path / "table"))
    assert_same_rows(df.select("row_position", "remark"), enumerate(remarks, 1))
    new_files = set(shared_dir.rglob("part-*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < 2_100


@pytest.mark.parametrize(
    "breaks", [(), ("\n", "\r\n", "\na,b\n", "\n\n", "no quote\n" * 40)]
)
def test_row_numbers_are_consecutive_across_files_splits_and_batches(
    spark, tmp_path, configure, breaks
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.maxPartitionNum": "6",
        }
    )
    configure({"spark.sql.files.openCostInBytes": "1"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, expected = random.Random(0), []

    def make_field() -> str:
        content = "".join(rng.choices(["x", ",", '""', *breaks], k=3))
        return rng.choice(["x", 'x"', f'"{content}"'])

    for name in ("a.csv", "b.csv"):
        endings = rng.choices(["\n", "\r\n", "\n\r\n", "\na,b\n"], k=80)
        text = "a,b\n" + "".join(
            f"{make_field()},{make_field()}{ending}" for ending in endings
        )
        (tmp_path / name).write_text(text, newline="")
        reader = csv.reader(io.StringIO(text, newline=""))
        expected += [record for record in reader if record not in ([], SCHEMA.names)]
    df = read_delimited(
        spark, str(tmp_path), SCHEMA, order_column="position", numbered=True
    )
    assert_same_rows(df, [(*record, n) for n, record in enumerate(expected, 1)])


def test_partitioned_write_streams_rows_without_sorting(spark, tmp_path):
    def generate_batches(_):
        for _ in range(20):
            yield pa.record_batch(
                {"outcome": ["kept", "dropped"] * 5_000, "open": [0] * 10_000}
            )
        # A sort-based writer would not open any output file until it had consumed all rows.
        deadline = time.monotonic() + 20
        pattern = "_temporary/**/outcome=*/part-*"
        while (
            num_files := len(list(tmp_path.glob(pattern)))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"outcome": ["kept"], "open": [num_files]})

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "outcome string, open long"
    )
    written_df = write_table(df, str(tmp_path), partition_by=["outcome"])
    expected = [("kept", 0, 100_000), ("dropped", 0, 100_000), ("kept", 2, 1)]
    assert_same_rows(written_df.groupBy("outcome", "open").count(), expected)


@pytest.mark.parametrize(
    "key", ["spark.sql.shuffle.partitions", "spark.sql.files.openCostInBytes"]
)
def test_overridden_config_is_restored_after_exception(spark, key):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), overridden(spark, key, "3"):
        assert spark.conf.get(key) == "3"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_cleaning_job_compresses_all_staged_inputs_and_reads_one_file_per_task(
    spark, make_inputs, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "1"}
    )
    inputs = make_inputs(
        readings=[reading("A", "PFOA", float(n)) for n in range(3_000)],
        service_zips=make_service_zips("A", "10001"),
        water_systems=[registered("A", "10")],
    )
    staged = {}

    def spy_publish(input_dir: str, publisher) -> None:
        num_partitions = read_input(spark, input_dir, "readings").rdd.getNumPartitions()
        staged.update(folder=Path(input_dir), tasks=num_partitions)
        publish(input_dir, publisher)

    def read_parts(base_dir: Path, name: str) -> list[bytes]:
        files = (base_dir / INPUT_FILES[name].file_name).glob("part-*")
        return [path.read_bytes() for path in sorted(files)]

    def extract_data_lines(contents) -> list[bytes]:
        return [line for content in contents for line in content.splitlines()[1:]]

    monkeypatch.setattr(cleaning, "publish", spy_publish)
    totals = cleaning.clean_and_publish(spark, inputs.data_dir)
    assert_same_rows(
        totals["output_name", "num_samples"], [("system", 3_000), ("area", 3_000)]
    )
    export_inputs(spark, inputs.data_dir, str(tmp_path))
    compressed = read_parts(staged["folder"], "readings")
    raw = read_parts(tmp_path, "readings")
    assert sum(map(len, compressed)) < sum(map(len, raw)) / 3
    assert staged["tasks"] == len(compressed) == 3
    for name in INPUT_FILES:
        decompressed = map(gzip.decompress, read_parts(staged["folder"], name))
        assert extract_data_lines(decompressed) == extract_data_lines(
            read_parts(tmp_path, name)
        )
