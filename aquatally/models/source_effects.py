"""Estimate the multiplicative effect of each reported source type on contaminant concentrations."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.models.vectors import map_rows
from aquatally.operators.answers import build_packed_features
from aquatally.vocabulary import SOURCE_COLUMNS

TERMS = ("intercept", *SOURCE_COLUMNS, "has_pfas_treatment")

# The normal equations are stored as the augmented matrix [X'X | X'y], with one row per term.
_ROW_LENGTH = len(TERMS) + 1


def regress_on_sources(
    summary: DataFrame, answers: DataFrame, min_systems: int = 20, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of the log mean on the source and treatment flags, per contaminant.

    All models are fitted in one pass. Each task computes partial normal equations for its
    partition and Spark sums them, which avoids shuffling a contaminant's rows to a single task.
    """
    flags = F.expr(
        f"1 | shiftleft(sources, 1) | shiftleft(has_pfas_treatment, {len(TERMS) - 1})"
    )
    examples = (
        summary.where("mean_concentration > 0")
        .join(build_packed_features(answers), "pwsid")
        .select(
            "contaminant",
            flags.alias("flags"),
            F.log("mean_concentration").alias("response"),
        )
    )
    equations = (
        examples.mapInPandas(
            _normal_equations, "contaminant string, amounts array<double>"
        )
        .select("contaminant", F.posexplode("amounts").alias("place", "amount"))
        .groupBy("contaminant", "place")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("contaminant")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "amount")))["amount"].alias(
                "sums"
            )
        )
        .where(F.col("sums")[0] >= min_systems)
    )
    solved = equations.withColumn(
        "effects", map_rows(lambda sums: _solve_ridge(sums, penalty), "sums")
    )
    return solved.select("*", F.posexplode("effects").alias("place", "effect")).select(
        "contaminant",
        F.get(F.lit(list(TERMS)), "place").alias("term"),
        F.exp("effect").alias("factor"),
        F.expr("bigint(sums[0]) AS num_systems"),
        F.expr("bigint(sums[place]) AS num_flagged"),
    )


def _normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in filter(len, batches):
        design_matrix = (
            batch["flags"].to_numpy()[:, np.newaxis] >> np.arange(len(TERMS)) & 1
        )
        augmented = np.column_stack([design_matrix, batch["response"]])
        groups = batch.groupby("contaminant").indices
        partial_sums = [
            (augmented[rows, :-1].T @ augmented[rows]).ravel()
            for rows in groups.values()
        ]
        yield pd.DataFrame({"contaminant": list(groups), "amounts": partial_sums})


def _solve_ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    equations = sums.reshape(-1, len(TERMS), _ROW_LENGTH)
    ridge = penalty * np.diag([term != "intercept" for term in TERMS])
    return np.linalg.solve(equations[..., :-1] + ridge, equations[..., -1:])[..., 0]
