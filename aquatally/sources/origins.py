"""Track the lineage of stored tables so they cannot be updated from a different input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquatally.sources import folders


def validate_input_identity(
    spark: SparkSession, folder: str, name: str, identity: str
) -> None:
    """Record the identity of input ``name`` on first use, and raise if it later differs."""
    marker_dir = f"{folder}/origins/{name}"
    recorded_identities = folders.list_names(spark, marker_dir)
    if not recorded_identities:
        folders.create_empty_file(spark, f"{marker_dir}/{identity}")
    elif recorded_identities != [identity]:
        raise ValueError(
            f"{folder} was made from a different {name} input; use a new folder."
        )


def content_digest(rows: DataFrame) -> str:
    """Return a short checksum of the rows that is independent of row order and file layout."""
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(38)"
    )
    num_rows, hash_sum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{num_rows}-{int(hash_sum or 0) % 2**64:016x}"
