"""Pivot long-format survey answers into one row of features per water system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.answers import (
    is_question,
    reports_treatment,
    best_ranked_response,
    reported_sources_bitmask,
)
from aquatally.functions.values import is_one_of, true_condition_names
from aquatally.vocabulary import (
    NO_TREATMENT_CODE,
    OCCURRENCE_QUESTION,
    ANSWER_PRECEDENCE,
    SOURCE_CODES,
    SOURCE_COLUMNS,
    SOURCE_DETAIL_QUESTION,
    SOURCES_QUESTION,
    TREATMENT_QUESTION,
)


def build_packed_features(answers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate all four questions per system in one pass, with ``sources`` as a bitmask."""
    return (
        answers.dropna(subset="pwsid")
        .groupBy("pwsid")
        .agg(
            best_ranked_response(OCCURRENCE_QUESTION).alias("prior_pfas"),
            best_ranked_response(SOURCES_QUESTION).alias("known_pfas_sources"),
            reported_sources_bitmask().alias("sources"),
            F.bool_or(reports_treatment()).cast("long").alias("has_pfas_treatment"),
            *extra_aggs,
        )
    )


def with_packed_features(df: DataFrame, features: DataFrame) -> DataFrame:
    """Left join each system's features. Unmatched systems get null answers and 0 for all flags."""
    joined = df.join(features, "pwsid", "left")
    return joined.fillna(0, subset=["sources", "has_pfas_treatment"])


def unpack_sources(df: DataFrame) -> DataFrame:
    """Expand the ``sources`` bitmask into the published format: one 0/1 column per source type."""
    other_cols = [
        name for name in df.columns if name not in ("sources", "has_pfas_treatment")
    ]
    flags = (
        f"bigint(bit_get(sources, {i})) AS {name}"
        for i, name in enumerate(SOURCE_COLUMNS)
    )
    return df.selectExpr(*other_cols, *flags, "has_pfas_treatment")


def build_answer_features(answers: DataFrame) -> DataFrame:
    """Return two ranked answers, 24 source flags and a treatment flag per responding system."""
    return unpack_sources(build_packed_features(answers))


def find_contradictions(answers: DataFrame) -> DataFrame:
    """Find conflicting or unrecognized answers, returning one row per system and ``finding``."""
    response = F.col("response")

    def has_answer(question: str, condition: Column) -> Column:
        return F.count_if(is_question(question) & condition) > 0

    def response_not_in(allowed: tuple[str, ...]) -> Column:
        return response.isNotNull() & ~is_one_of("response", allowed)

    is_yes = response == "Yes"
    is_no = response == "No"
    is_invalid = response_not_in(ANSWER_PRECEDENCE)
    has_source = has_answer(SOURCE_DETAIL_QUESTION, is_one_of("response", SOURCE_CODES))
    has_treatment = has_answer(
        TREATMENT_QUESTION, response_not_in((NO_TREATMENT_CODE,))
    )
    findings = true_condition_names(
        occurrence_conflict=has_answer(OCCURRENCE_QUESTION, is_yes)
        & has_answer(OCCURRENCE_QUESTION, is_no),
        sources_conflict=has_answer(SOURCES_QUESTION, is_yes)
        & has_answer(SOURCES_QUESTION, is_no),
        odd_answer=has_answer(OCCURRENCE_QUESTION, is_invalid)
        | has_answer(SOURCES_QUESTION, is_invalid),
        codes_without_yes=has_source & ~has_answer(SOURCES_QUESTION, is_yes),
        unknown_code=has_answer(SOURCE_DETAIL_QUESTION, response_not_in(SOURCE_CODES)),
        treatment_conflict=has_answer(TREATMENT_QUESTION, response == NO_TREATMENT_CODE)
        & has_treatment,
        treatment_by_blank=has_answer(TREATMENT_QUESTION, response.isNull())
        & ~has_treatment,
    )
    return (
        answers.dropna(subset="pwsid")
        .groupBy("pwsid")
        .agg(findings.alias("findings"), F.count("*").alias("num_answers"))
        .select("pwsid", F.explode("findings").alias("finding"), "num_answers")
    )
