"""Bootstrap confidence intervals for area means, computed by resampling each area's systems."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION, strict_weighted_mean
from aquatally.operators.joins import join_lookup
from aquatally.sources.schemas import AREA_KEY
from aquatally.workspace import materialize


def area_intervals(
    weighted_rows: DataFrame,
    confidence_level: float = 0.9,
    min_systems: int = 10,
    num_resamples: int = 400,
    block_size: int = 4_096,
) -> DataFrame:
    """Bootstrap ``lower_mean`` and ``upper_mean`` for each area row with enough systems.

    An area's systems are hashed into blocks of about ``block_size`` for parallel processing. One
    multinomial draw per resample allocates the sample size across blocks, so this is equivalent to
    the standard bootstrap at any size. All random draws are seeded from key hashes, so reruns and
    task retries produce the same bounds.
    """
    systems = materialize(
        weighted_rows.select(*AREA_KEY, "pwsid", "mean_concentration", POPULATION)
    )
    areas = materialize(
        systems.groupBy(*AREA_KEY).agg(
            F.count("*").alias("num_systems"),
            strict_weighted_mean("mean_concentration").alias("mean_concentration"),
            F.min("mean_concentration").alias("lowest"),
            F.max("mean_concentration").alias("highest"),
        )
    )
    eligible = areas.where(F.col("num_systems") >= min_systems).dropna(
        subset="mean_concentration"
    )
    eligible_systems = join_lookup(
        systems, eligible.select(*AREA_KEY, "num_systems"), AREA_KEY
    )
    resampled = _resampled_means(
        _build_blocks(eligible_systems, block_size), num_resamples
    )

    def get_percentile(quantile: float) -> Column:
        """Return a percentile, clamped to the system means' range to guard against rounding."""
        mean = F.col("means")[round(quantile * (num_resamples - 1))]
        return F.when(mean.isNotNull(), F.least(F.greatest(mean, "lowest"), "highest"))

    tail = (1 - confidence_level) / 2
    return areas.join(resampled, list(AREA_KEY), "left").select(
        *AREA_KEY,
        "num_systems",
        "mean_concentration",
        get_percentile(tail).alias("lower_mean"),
        get_percentile(1 - tail).alias("upper_mean"),
    )


def _build_blocks(systems: DataFrame, block_size: int) -> DataFrame:
    """Return one row per block with sorted ``members`` and its area's block sizes (``layout``)."""
    block_id = F.pmod(F.xxhash64("pwsid"), F.ceil(F.col("num_systems") / block_size))
    grouped = systems.groupBy(*AREA_KEY, block_id.alias("block"))
    members = F.sort_array(
        F.collect_list(F.struct("pwsid", "mean_concentration", POPULATION))
    )
    layout = F.sort_array(F.collect_list(F.struct("block", "count")))
    layouts = grouped.count().groupBy(*AREA_KEY).agg(layout.alias("layout"))
    return join_lookup(grouped.agg(members.alias("members")), layouts, AREA_KEY)


def _resampled_means(blocks: DataFrame, num_resamples: int) -> DataFrame:
    """Return one row per area with the sorted weighted ``means`` of its resamples."""

    @F.pandas_udf("amounts array<double>, weights array<double>")
    def resample(*columns: pd.Series) -> pd.DataFrame:
        totals = [_resampled_totals(*block, num_resamples) for block in zip(*columns)]
        return pd.DataFrame(totals, columns=["amounts", "weights"])

    block_index = F.array_position("layout.block", F.col("block")) - 1
    member_cols = "members.mean_concentration", f"members.{POPULATION}"
    block_totals = resample(
        F.xxhash64(*AREA_KEY), "layout.count", block_index, *member_cols
    )
    exploded_totals = F.posexplode(F.arrays_zip("drawn.amounts", "drawn.weights"))
    return (
        blocks.withColumn("drawn", block_totals)
        .select(*AREA_KEY, exploded_totals.alias("resample", "totals"))
        .groupBy(*AREA_KEY, "resample")
        .agg((F.sum("totals.amounts") / F.sum("totals.weights")).alias("mean"))
        .groupBy(*AREA_KEY)
        .agg(F.sort_array(F.collect_list("mean")).alias("means"))
    )


def _resampled_totals(
    seed: int,
    block_sizes: np.ndarray,
    block_index: int,
    means: np.ndarray,
    weights: np.ndarray,
    num_resamples: int,
) -> tuple[np.ndarray, ...]:
    """Return one block's weighted sum and total weight for each resample.

    All blocks in an area generate the same multinomial draws, and each uses its own column.
    """
    area_rng, block_rng = (
        np.random.default_rng([abs(seed), stream]) for stream in (0, block_index + 1)
    )
    sample_sizes = area_rng.multinomial(
        block_sizes.sum(), block_sizes / block_sizes.sum(), num_resamples
    )[:, block_index]
    resample_ids = np.repeat(np.arange(num_resamples), sample_sizes)
    sample_indices = block_rng.integers(len(means), size=len(resample_ids))
    summands = (means * weights)[sample_indices], weights[sample_indices]
    return tuple(
        np.bincount(resample_ids, values, num_resamples) for values in summands
    )
