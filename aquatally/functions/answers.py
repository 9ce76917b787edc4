"""Column expressions for the survey answers that water systems submit with their samples."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquatally.functions.values import index_in
from aquatally.vocabulary import (
    NO_TREATMENT_CODE,
    ANSWER_PRECEDENCE,
    SOURCE_CODES,
    SOURCE_DETAIL_QUESTION,
    TREATMENT_QUESTION,
)


def is_question(question: str) -> Column:
    """Check whether a row answers ``question``. Never returns null."""
    return F.col("additional_data_element").eqNullSafe(question)


def reports_treatment() -> Column:
    """Check whether a row answers the treatment question with anything but "none", even null."""
    return is_question(TREATMENT_QUESTION) & ~F.col("response").eqNullSafe(
        NO_TREATMENT_CODE
    )


def answer_rank(col_name: str = "response") -> Column:
    """Rank Yes, DK and No as 0, 1 and 2, and any other value, including null, as 3."""
    return F.coalesce(
        index_in(col_name, ANSWER_PRECEDENCE), F.lit(len(ANSWER_PRECEDENCE))
    )


def best_ranked_response(question: str) -> Column:
    """Aggregate to the best-ranked response to ``question``, breaking ties by lowest ``seq``."""
    sort_key = F.struct(answer_rank().alias("rank"), "seq")
    return F.min_by("response", F.when(is_question(question), sort_key))


def combined_answer(col_name: str) -> Column:
    """Aggregate answers with precedence Yes > DK > No, returning null if all are null.

    Unlike in :func:`best_ranked_response`, an unranked answer counts as No.
    """
    rank_of_no = F.lit(ANSWER_PRECEDENCE.index("No"))
    best_rank = F.min(
        F.when(F.col(col_name).isNotNull(), F.least(answer_rank(col_name), rank_of_no))
    )
    return F.get(F.lit(list(ANSWER_PRECEDENCE)), best_rank)


def reported_sources_bitmask() -> Column:
    """Aggregate the reported source codes into a bitmask with one bit per known code."""
    bit_index = F.when(
        is_question(SOURCE_DETAIL_QUESTION), index_in("response", SOURCE_CODES)
    )
    return F.coalesce(
        F.bit_or(F.call_function("shiftleft", F.lit(1), bit_index)), F.lit(0)
    )
