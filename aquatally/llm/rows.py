"""Deterministic row keys for joining back to tables with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["id", "digest"]


def sortable_id(id_col: str) -> Column:
    """Cast an id column to long, replacing nulls with the maximum value so they sort last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct and add a ``ROW_KEY`` shared only by duplicate rows.

    The key depends only on the row's values, so it is stable across scans and retries. Nesting
    prevents name collisions between the caller's columns and those an operator adds.
    """
    other_columns = F.to_json(F.col("row").dropFields("text"))
    return docs.select(F.struct("*").alias("row")).select(
        sortable_id("row.doc_id").alias("id"),
        F.xxhash64("row.text", other_columns).alias("digest"),
        "row",
    )


def unnest_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Restore the columns nested by :func:`with_row_key`, replacing the ``text`` column."""
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
