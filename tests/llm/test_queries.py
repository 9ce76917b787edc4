"""Test each predefined corpus query and the pipeline on realistic tables."""

import base64
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aquatally.llm import queries, queries_sql
from aquatally.sources.tables import table_path
from aquatally.workspace import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm import test_pii, test_quality, test_simhash, test_substrings
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from tests.llm.test_packing import get_tokenizer_path


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fetch_sql_rows(data_dir, table_name, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
        )
        return connection.execute(sql).fetchall()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_nearest_vectors(spark, sample_dir):
    expected = fetch_sql_rows(sample_dir, "embeddings", queries_sql.NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: is_held_out(n) for n in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_packed_pieces_match_tokenizer_ids(spark, sample_dir, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        list(texts.values())
    )
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        assert doc_tokens == len(ids[doc_id])


def test_archived_pages_round_trip(spark, sample_dir):
    pages = read_column_by_id(sample_dir, "pages", "html")
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in zip(pages, map(str.encode, pages.values()))
    ]
    actual = queries.archived_pages(spark, sample_dir)
    assert_same_rows(actual.drop("record_type", "refers_to"), expected)


def test_corruption_in_newly_written_archives_fails_the_job(
    spark, sample_dir, tmp_path, monkeypatch
):
    def write_corrupt_archive(pages, folder, **options):
        Path(folder).mkdir()
        Path(folder, "part-0.warc.gz").write_text("made-up damage")

    monkeypatch.setattr(queries.warc, "write_archives", write_corrupt_archive)
    with pytest.raises(Exception, match="no version line at byte 0"):
        queries.archived_pages(spark, sample_dir, str(tmp_path))


def test_mixed_sources_meet_targets(spark, sample_dir, texts):
    usage = queries.mixed_sources(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in usage} == {
        n: len(split_words(texts[n])) for n in texts
    }
    targets = {row.source: row.target for row in usage}
    sampled_words = Counter()
    for row in usage:
        assert row.taken <= 3 * row.size and row.target <= 3 * row.source_size
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    _, second_target, third_target, *_ = (targets[source] for source in sorted(targets))
    assert second_target == pytest.approx(2 * third_target)


def test_detects_toxicity_in_held_out_documents(spark, large_dir):
    labels = read_column_by_id(large_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in rows)
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[0, 0] > 50 * confusion[0, 1]
    )


def test_quality_verdicts_match_reference_counts_and_labels(spark, sample_dir, texts):
    assessed = materialize(queries.quality_verdicts(spark, sample_dir))
    expected = [test_quality.reference_quality_row(*row) for row in texts.items()]
    assert_same_rows(
        assessed.select(*test_quality.COUNT_COLUMNS, "base_failed"), expected
    )
    labels = read_column_by_id(sample_dir, "labels", "quality")
    base_passed_rows = assessed.filter("NOT base_failed").collect()
    confusion = Counter((labels.get(row.doc_id), row.kept) for row in base_passed_rows)
    assert confusion[1, True] > 99 * confusion[1, False]
    assert confusion[0, False] > 5 * confusion[0, True]


def test_pii_spans(spark, sample_dir, texts):
    def build_expected_row(doc_id):
        spans = test_pii.reference_spans(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(span[0] for span in spans)
        return (
            doc_id,
            *(counts[kind] for kind in test_pii.RULES),
            sha256(serialized),
            serialized,
        )

    assert_same_rows(
        queries.pii_spans(spark, sample_dir), map(build_expected_row, texts)
    )


def test_repeated_passages(spark, sample_dir, texts):
    deduplicated = test_substrings.brute_force_deduplicate(texts.items(), 20)
    expected = [(*counts, sha256(text)) for *counts, text in deduplicated]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = np.array(
        [test_simhash.reference_fingerprint(text) for text in texts.values()], np.uint64
    )
    components = test_simhash.label_connected_components(
        list(texts), test_simhash.within_hamming_radius(fingerprints, 2)
    )
    expected = zip(texts, (f"{value:016x}" for value in fingerprints), components)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_each_pipeline_stage_applies_its_transformation(spark, sample_dir, texts):
    results = [queries.read(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    non_toxic, deduplicated, redacted, mixed = (
        collect_rows(docs["doc_id", "text"]) for docs in results[1:-1]
    )

    labels = read_column_by_id(sample_dir, "labels", "toxic")
    dropped_by_label = Counter(map(labels.get, texts.keys() - dict(non_toxic).keys()))
    assert dropped_by_label[1] > 0.8 * sum(labels.values()) and dropped_by_label[
        0
    ] < 0.02 * len(labels)
    assert set(deduplicated) < set(non_toxic) and len(deduplicated) == len(
        {text for _, text in deduplicated}
    )
    for doc_id, text in redacted:
        assert not test_pii.reference_spans(text)
        assert (text != texts[doc_id]) == bool(test_pii.reference_spans(texts[doc_id]))
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=10)
    copy_counts = Counter(doc_id for doc_id, _ in mixed)
    # The sources are roughly equal in size, so the largest weight requires just under two epochs.
    assert max(copy_counts.values()) == 2 and copy_counts.keys() < dict(redacted).keys()
    assert copy_counts == Counter(
        piece.doc_id for piece in results[-1].filter("start = 0").collect()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    labels = spark.createDataFrame(
        [(row[0], 0) for row in rows], "doc_id long, toxic int"
    )
    labels.write.parquet(table_path(str(tmp_path), "labels"))
    packed_doc_ids = {
        piece.doc_id
        for piece in corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    }
    assert packed_doc_ids >= {4, 5, 6, 7, 8, -9, 10} if rows else not packed_doc_ids
