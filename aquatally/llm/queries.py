"""Queries that run each corpus operator on a full table with its standard settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquatally.llm import warc
from aquatally.llm.language import fit_language_model
from aquatally.llm.mixing import DataMixture, mix_sources, cyclic_weights
from aquatally.llm.packing import pack_along_curve
from aquatally.llm.pii import BASE_KINDS, detect_pii
from aquatally.llm.quality import assess_quality, fit_references
from aquatally.llm.search import quantize, top_k
from aquatally.llm.simhash import find_near_duplicate_groups
from aquatally.llm.substrings import deduplicate_substrings
from aquatally.llm.toxicity import ToxicityModel, fit_toxicity
from aquatally.sources.tables import table_path
from aquatally.workspace import resolve_output_folder

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOKENIZER_NAME = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the holdout split."""
    labels = read(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read(spark, data_dir, "documents"), labels)


def build_standard_mix(docs: DataFrame) -> DataMixture:
    """Mix sources to the corpus's word count, with cyclic weights 5, 2, 1 and up to 3 epochs."""
    return mix_sources(docs, cyclic_weights(5, 2, 1), share=1.0, max_epochs=3)


def build_standard_packing(
    docs: DataFrame, tokenizer_dir: str | None = None, separate_repeats: bool = False
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with ``ids`` and a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = pack_along_curve(
        docs,
        tokenizer_path,
        end_id=1,
        sequence_tokens=2048,
        separate_repeats=separate_repeats,
    )
    return pieces.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "curve_key", "ids"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five embeddings by inner product for each ``vec_id`` divisible by 50."""
    vectors = quantize(read(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = read(spark, data_dir, "documents")
    prediction = fit_language_model(docs.filter(~held_out())).identify("text")
    predictions = docs.select("doc_id", held_out(), prediction.alias("guess"))
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in the packed sequences."""
    return build_standard_packing(
        read(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata.

    A gap in a newly written archive indicates data loss, so it fails the job.
    """
    archive_dir = resolve_output_folder(spark, output, "archives")
    warc.write_archives(
        read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    error_message = F.concat_ws(
        " ", "problem", F.lit("at byte"), "offset", F.lit("of"), "path"
    )
    is_valid = F.assert_true(F.isnull("problem"), error_message).isNull()
    captures = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir).filter(is_valid),
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=warc.sha1_base32("payload"),
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return build_standard_mix(docs).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = train_toxicity_model(spark, data_dir).score("text").alias("score")
    scored = read(spark, data_dir, "documents").select("doc_id", held_out(), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, quality flags and language reference distances."""
    docs = read(spark, data_dir, "documents")
    return assess_quality(docs, fit_references(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reference", "char_distance", "word_distance"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of its base regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return detect_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and return each document's word counts and text hash."""
    deduplicated = deduplicate_substrings(
        read(spark, data_dir, "documents"), window_words=20
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
