"""PII detection using fixed regexes, extended by bootstrapping from the context of their matches.

Regex matches seed the bootstrap (Brin, 1998; Agichtein and Gravano, 2000). Every identifier-like
token is an *instance*, and its adjacent words are its context *patterns*. A pattern's confidence is
the fraction of its occurrences in the corpus that are adjacent to known instances. Instances next
to high-confidence patterns are then added to the known set. For example, "call me on" is learned as
a cue for phone numbers in any format, while "of the" never reaches the confidence threshold.

Uses only built-in Spark SQL functions, so no rows are serialized to Python.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.llm.rows import ROW_KEY, with_row_key, unnest_with_text
from aquatally.operators.joins import join_lookup
from aquatally.workspace import materialize, release_materialized


class _PiiDetector(NamedTuple):
    """A regex, a cheaper prefilter regex with no false negatives, and a match validator."""

    pattern: str
    hint: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.concat(value, F.lit(".")).rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){4}$"
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    checksum = F.reduce(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
_BASE_SCANS = {
    "email": _PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": _PiiDetector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\.[0-9]++\.[0-9]", _is_ip
    ),
    "card": _PiiDetector(r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x200-9-]{11}", _is_card),
    "phone": _PiiDetector(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
}
BASE_KINDS = tuple(_BASE_SCANS)

# Candidate identifiers are digit groups or compound tokens containing a digit, "@" or "_", of any
# length. Digit groups stop before a token that merely starts with digits, such as "2nd".
_CANDIDATE = "candidate"
_JOINED_GROUP = r"(?:\)?[./-][0-9]++)"
_TOKEN_END = r"(?![\p{L}@_])"
_NUMBER = rf"[0-9]++{_JOINED_GROUP}*+{_TOKEN_END}"
_CANDIDATE_SCAN = _PiiDetector(
    r"(?<![\p{L}\p{N}@_.%+/-])(?:"
    rf"\(?(?:{_NUMBER}(?:\)?\x20{_NUMBER})++|[0-9]++{_JOINED_GROUP}++{_TOKEN_END})"
    r"|(?=[\p{L}.%+/-]*+[\p{N}@_])[@+]?[\p{L}\p{N}]++(?:[@_.%+/-]++[\p{L}\p{N}]++)*+)",
    "[0-9@_]",
)

_CUE_WORD = r"[\p{L}\p{N}]+"
_CONTEXT_CHARS = 80
_PATTERN = ["side", "cue"]
# A cue has at most _CONTEXT_CHARS characters, so this limit bounds the broadcast size.
_MAX_BROADCAST_CUES = 200_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for bootstrapping new identifiers.

    A pattern is trusted if its confidence is at least ``min_confidence`` and it occurs next to at
    least ``min_support`` distinct known values of one kind. ``iterations`` caps the number of
    propagation rounds to limit semantic drift.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the PII ``spans`` of each ``(doc_id, text)`` row as ``(kind, start, end)`` structs.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then in ``BASE_KINDS`` order, and spans of different base kinds may overlap. Learned spans never
    overlap another span and take the highest-scoring kind, such as ``phone_like``, with ties broken
    alphabetically. ``seeds`` optionally supplies more known identifiers as ``(kind, value)``. Null
    text has no spans. Duplicate rows count once as evidence and get identical results.
    """
    rows = with_row_key(docs.select("doc_id", "text"))
    fields = ("kind", "start", "end")
    spans = F.transform(
        "spans", lambda span: F.struct(*(span[f].alias(f) for f in fields))
    )
    joined = rows.join(_find_spans(rows, seeds, bootstrap), ROW_KEY, "left")
    return joined.select("row.doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return all rows, replacing each span from :func:`detect_pii` with a ``[KIND]`` placeholder.

    Overlapping spans share the first span's placeholder. Texts without spans are unchanged.
    """
    rows = with_row_key(docs)

    def redact_text(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), segment), "UTF-32"
            )

        def redact_segment(span: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.concat(slice_text(span.covered, span.start), placeholder)

        leading_spans = F.filter("spans", lambda span: span.start >= span.covered)
        tail = slice_text(F.array_max("spans.end"), F.length("row.text"))
        return F.concat(
            F.array_join(F.transform(leading_spans, redact_segment), ""), tail
        )

    # UTF-32 uses a fixed four bytes per code point, so slicing does not rescan the preceding text.
    redacted_text = F.transform(F.array(F.encode("row.text", "UTF-32")), redact_text)[0]
    joined = rows.join(_find_spans(rows, seeds, bootstrap), ROW_KEY, "left")
    return unnest_with_text(
        joined,
        F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redacted_text),
    )


def _find_spans(
    rows: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the sorted ``spans`` of each row that contains PII.

    A span's ``covered`` field is the maximum end offset of the preceding spans.
    """
    texts = rows.select(*ROW_KEY, "row.text")
    mentions = materialize(_extract_mentions(texts))
    base_matches = mentions.filter(F.col("kind") != _CANDIDATE)
    known_values = base_matches.select("kind", "value")
    if seeds is not None:
        known_values = known_values.union(seeds.select("kind", "value").dropna())
    instances = _propagate_scores(
        known_values, _build_pattern_graph(texts, mentions, bootstrap), bootstrap
    )
    candidates = mentions.filter(F.col("kind") == _CANDIDATE).drop("kind")
    learned_matches = join_lookup(
        candidates, instances.select("value", "kind"), ["value"]
    )
    spans = base_matches.unionByName(
        learned_matches.withColumn("kind", F.concat("kind", F.lit("_like")))
    )
    spans = spans.withColumn(
        "rank", F.array_position(F.lit(list(BASE_KINDS)), F.col("kind"))
    )
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "rank")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rank", "kind", "end", "covered"))
    )
    spans = spans.withColumn("covered", F.coalesce(max_previous_end, F.lit(0)))
    return spans.groupBy(*ROW_KEY).agg(sorted_spans.alias("spans"))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract base matches and the candidates that do not overlap them, with offsets and context.

    Splitting a text on a regex yields the gaps between its matches. Offsets are derived from a
    running sum of the gap and match lengths.
    """
    detectors = {**_BASE_SCANS, _CANDIDATE: _CANDIDATE_SCAN}

    def split_segments(kind: str, detector: _PiiDetector) -> Column:
        gaps = F.split("text", detector.pattern).alias("gap")
        values = F.regexp_extract_all("text", F.lit(detector.pattern), 0).alias("value")
        segment_structs = F.transform(
            F.arrays_zip(gaps, values),
            lambda segment, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                F.length(segment.gap).alias("gap"),
                F.left(segment.gap, F.lit(_CONTEXT_CHARS)).alias("gap_start"),
                F.right(segment.gap, F.lit(_CONTEXT_CHARS)).alias("before"),
                segment.value.alias("value"),
            ),
        )
        return F.when(F.col("text").rlike(detector.hint), segment_structs).otherwise(
            F.array()
        )

    segments = texts.filter(F.col("text").rlike(_CANDIDATE_SCAN.hint)).select(
        *ROW_KEY,
        F.inline(
            F.concat(
                *(
                    split_segments(kind, detector)
                    for kind, detector in detectors.items()
                )
            )
        ),
    )
    segments = (
        segments.filter("number > 0 OR value IS NOT NULL")
        .distinct()
        .repartition(*ROW_KEY)
    )
    segment_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(segment_window).cast("int")
    validity_checks = (
        F.when(F.col("kind") == kind, detectors[kind].accepts(F.col("value")))
        for kind in detectors
    )
    matches = (
        segments.withColumns(
            {"end": end, "after": F.lead("gap_start").over(segment_window)}
        )
        .filter(F.col("value").isNotNull() & F.coalesce(*validity_checks))
        .withColumn("start", F.col("end") - F.length("value"))
    )
    is_base = F.col("kind") != _CANDIDATE
    doc_window = Window.partitionBy(*ROW_KEY)
    last_base_end = F.max(F.when(is_base, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (last_base_end > F.col("start")) | (next_base_start < F.col("end"))
    flagged = matches.withColumn("overlaps", overlaps.eqNullSafe(True))
    mentions = flagged.filter(is_base | ~F.col("overlaps"))
    return mentions.select(*ROW_KEY, "kind", "start", "end", "value", "before", "after")


def _extract_cue_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_CUE_WORD), 0)


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Build ``(side, cue, value)`` edges, weighted by their ``share`` of the cue's occurrences.

    A pattern is the one or two words before a mention, or the two words after it. Patterns that
    would miss the thresholds even if all their instances were known are pruned.
    """

    def build_pattern(side: str, *positions: int) -> Column:
        words = [F.try_element_at(side, F.lit(position)) for position in positions]
        cue = F.when(F.size(side) >= len(positions), F.concat_ws(" ", *words))
        return F.struct(F.lit(side).alias("side"), cue.alias("cue"))

    contexts = mentions.withColumns(
        {side: _extract_cue_words(side) for side in ("before", "after")}
    )
    patterns = F.array(
        build_pattern("before", -1),
        build_pattern("before", -2, -1),
        build_pattern("after", 1, 2),
    )
    cooccurrences = contexts.select("value", F.inline(patterns)).dropna()
    edges = cooccurrences.groupBy(*_PATTERN, "value").count()
    supported_patterns = materialize(
        edges.groupBy(*_PATTERN)
        .agg(F.count("*").alias("instances"), F.sum("count").alias("mentions"))
        .filter(F.col("instances") >= bootstrap.min_support)
    )
    # Add one to the denominator so that a rare pattern cannot reach full confidence.
    smoothed_occurrences = F.greatest("occurrences", "mentions") + 1
    candidate_patterns = (
        supported_patterns.join(
            _count_cue_occurrences(texts, supported_patterns.select("cue")), "cue"
        )
        .withColumn("occurrences", smoothed_occurrences)
        .filter(F.col("mentions") >= bootstrap.min_confidence * F.col("occurrences"))
    )
    share = (F.col("count") / F.col("occurrences")).alias("share")
    graph = materialize(
        join_lookup(edges, candidate_patterns, _PATTERN).select(
            *_PATTERN, "value", share
        )
    )
    release_materialized(supported_patterns)
    return graph


def _count_cue_occurrences(texts: DataFrame, cues: DataFrame) -> DataFrame:
    """Count each cue's occurrences across all texts, whether or not it is next to a mention."""
    if cues.count() <= _MAX_BROADCAST_CUES:
        cues = F.broadcast(cues)
    next_words = F.slice("words", 2, F.size("words"))
    word_pairs = texts.select(_extract_cue_words("text").alias("words")).select(
        F.inline(F.arrays_zip(F.col("words").alias("word"), next_words.alias("next")))
    )
    ngrams = word_pairs.selectExpr(
        "explode(array(word, concat(word, ' ', next))) AS cue"
    )
    ngram_counts = ngrams.groupBy("cue").agg(F.count("*").alias("occurrences"))
    # Spark pushes a broadcast semi-join below the aggregation; otherwise only counts are shuffled.
    return ngram_counts.join(cues, "cue", "left_semi")


def _propagate_scores(
    known_values: DataFrame, graph: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Propagate scores from ``known_values`` through the graph and return ``(value, kind, score)``.

    An instance's score is the probability that at least one of its trusted patterns is correct
    (noisy-OR). Scores are rounded so that summation order cannot affect a threshold or a tie.
    """
    seeds = known_values.groupBy("value").agg(
        F.min("kind").alias("kind"), F.lit(1.0).alias("score")
    )
    instances = seeds
    for _ in range(bootstrap.iterations if graph.count() else 0):
        confidence = F.round(F.sum(F.col("share") * F.col("score")), 9)
        trusted_patterns = (
            join_lookup(graph, instances, ["value"])
            .groupBy(*_PATTERN, "kind")
            .agg(confidence.alias("confidence"), F.count("*").alias("support"))
            .filter(F.col("confidence") >= bootstrap.min_confidence)
            .filter(F.col("support") >= bootstrap.min_support)
        )
        discovered = (
            join_lookup(graph, trusted_patterns, _PATTERN)
            .groupBy("value", "kind")
            .agg(F.round(1 - F.product(1 - F.col("confidence")), 9).alias("score"))
        )
        best_match = F.min_by(
            F.struct("kind", "score"), F.struct(-F.col("score"), "kind")
        )
        merged = seeds.union(discovered).groupBy("value").agg(best_match.alias("best"))
        previous = instances
        instances = materialize(merged.select("value", "best.*"))
        release_materialized(previous)
    return instances
