"""Principal component analysis (PCA) of water system contaminant profiles."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.models.profiles import NUM_AXES, array_over_axes
from aquatally.models.vectors import map_rows
from aquatally.vocabulary import COMMON_CONTAMINANTS


def principal_components(profiles: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the loadings of the top components, one row per component and contaminant.

    Spark aggregates the profiles into a covariance matrix in one pass, and only that matrix is
    decomposed. The result is empty unless there are more systems than ``num_components``.
    """
    cov_rows = (
        array_over_axes(f"covar_samp(profile[{row}], profile[{{axis}}])")
        for row in range(NUM_AXES)
    )
    moments = profiles.agg(
        F.count("*").alias("num_systems"), F.concat(*cov_rows).alias("covariance")
    )
    decomposed = moments.filter(F.col("num_systems") > num_components).select(
        "num_systems",
        map_rows(
            lambda covariances: _eigendecompose(covariances)[0], "covariance"
        ).alias("variances"),
        map_rows(
            lambda covariances: _eigendecompose(covariances)[1], "covariance"
        ).alias("loadings"),
    )
    top_loadings = F.slice("loadings", 1, num_components * NUM_AXES)
    variance = F.expr(f"variances[int(place DIV {NUM_AXES})]")
    total_variance = F.aggregate("variances", F.lit(0.0), lambda acc, x: acc + x)
    return decomposed.select(
        "*", F.posexplode(top_loadings).alias("place", "loading")
    ).select(
        F.expr(f"place DIV {NUM_AXES} + 1").alias("component"),
        F.get(F.lit(list(COMMON_CONTAMINANTS)), F.col("place") % NUM_AXES).alias(
            "contaminant"
        ),
        "loading",
        variance.alias("component_variance"),
        F.try_divide(variance, total_variance).alias("variance_share"),
        "num_systems",
    )


def _eigendecompose(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their flattened eigenvectors.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariances.reshape(-1, NUM_AXES, NUM_AXES)
    )
    components = eigenvectors.transpose(0, 2, 1)[:, ::-1]
    largest = np.take_along_axis(
        components, np.abs(components).argmax(2, keepdims=True), 2
    )
    return eigenvalues[:, ::-1].clip(0), (components * np.sign(largest)).reshape(
        len(eigenvalues), -1
    )
