"""Streaming aggregations that are updated incrementally as readings arrive.

Each uses partial aggregation before the shuffle and keeps one small state row per output row.
None uses a watermark, because readings must be counted no matter how late they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import POPULATION
from aquatally.functions.readings import (
    collection_date,
    concentration,
    detected_value,
    is_detection,
)
from aquatally.operators.summaries import summarize_readings
from aquatally.sources.origins import content_digest, validate_input_identity
from aquatally.sources.schemas import AREA_KEY, SUMMARY, SUMMARY_KEY
from aquatally.streaming.job import ParquetSink, ForeachBatchSink, StreamingJob
from aquatally.workspace import cached, materialize

# A month is closed this many days after it ends.
DAYS_UNTIL_CLOSED = 90


class SampleSummaryJob(StreamingJob):
    """Maintains summary statistics per water system and contaminant."""

    def __init__(self, readings: DataFrame, folder: str):
        super().__init__(readings.sparkSession, folder)
        self._readings = readings
        self.summaries = self.table("summaries", SUMMARY, SUMMARY_KEY)

    def outputs(self) -> dict[str, ForeachBatchSink | ParquetSink]:
        return {
            "summaries": ForeachBatchSink(
                summarize_readings(self._readings), self.summaries.commit, "update"
            )
        }

    def result(self) -> DataFrame:
        return self.summaries.read()


class AreaExposureJob(StreamingJob):
    """Maintains population-weighted metrics per ZIP prefix as running sums.

    The aggregation state provides a system's new totals, and subtracting the batch's readings gives
    its previous totals. The delta between their contributions is added to the system's areas, so
    each batch reads only the systems it affects.
    """

    # SQL templates for a system's contribution to each of its areas; {0} is its totals struct.
    _SUMS = {
        "num_systems": "bigint({0}.samples > 0)",
        "num_measured": "bigint({0}.values > 0)",
        "num_samples": "{0}.samples",
        "people": f"int({{0}}.samples > 0) * {POPULATION}",
        "weighted_rates": f"{{0}}.detections / greatest({{0}}.samples, 1) * {POPULATION}",
        "weighted_means": f"IF({{0}}.values > 0, {{0}}.amount / {{0}}.values, 0) * {POPULATION}",
    }

    def __init__(
        self,
        readings: DataFrame,
        prefixes: DataFrame,
        populations: DataFrame,
        folder: str,
    ):
        super().__init__(readings.sparkSession, folder)
        self._tallies = readings.dropna(subset=SUMMARY_KEY).select(
            *SUMMARY_KEY,
            F.lit(1).alias("samples"),
            is_detection().cast("int").alias("detections"),
            F.isnotnull(concentration()).cast("int").alias("values"),
            F.coalesce(concentration(), F.lit(0.0)).alias("amount"),
        )
        self._measures = self._tallies.drop(*SUMMARY_KEY).columns
        self._weights = materialize(prefixes.join(populations, "pwsid"))
        validate_input_identity(
            self.spark, folder, "weights", content_digest(self._weights)
        )
        empty_batch = self.spark.createDataFrame([], self._totals_and_readings().schema)
        self.areas = self.table("areas", self._changes(empty_batch).schema, AREA_KEY)

    def outputs(self) -> dict[str, ForeachBatchSink | ParquetSink]:
        return {
            "areas": ForeachBatchSink(
                self._totals_and_readings(), self._apply, "update"
            )
        }

    def result(self) -> DataFrame:
        return self.areas.read().selectExpr(
            *AREA_KEY,
            "num_systems",
            "num_samples",
            "weighted_rates / people AS detection_rate",
            "IF(num_measured = num_systems, weighted_means / people, NULL) AS mean_concentration",
        )

    def _totals_and_readings(self) -> DataFrame:
        totals = _sum_by_key(self._tallies, SUMMARY_KEY).withColumn(
            "is_total", F.lit(True)
        )
        return totals.union(self._tallies.withColumn("is_total", F.lit(False)))

    def _changes(self, batch: DataFrame) -> DataFrame:
        def sum_measures(reading_weight: int) -> Column:
            weight = F.when(F.col("is_total"), 1).otherwise(reading_weight)
            return F.struct(
                *(F.sum(weight * F.col(name)).alias(name) for name in self._measures)
            )

        totals = batch.groupBy(*SUMMARY_KEY).agg(
            sum_measures(0).alias("new"), sum_measures(-1).alias("old")
        )
        delta_exprs = (
            f"{template.format('new')} - {template.format('old')} AS {name}"
            for name, template in self._SUMS.items()
        )
        deltas = totals.join(self._weights, "pwsid").selectExpr(*AREA_KEY, *delta_exprs)
        return _sum_by_key(deltas, AREA_KEY)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._changes(batch)) as deltas:
            existing = self.areas.read().join(deltas, list(AREA_KEY), "left_semi")
            self.areas.commit(
                _sum_by_key(deltas.unionByName(existing), AREA_KEY), batch_id
            )


def _sum_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in df.drop(*key).columns)
    )


class MonthlyDetectionsJob(StreamingJob):
    """Counts detections per collection month and state, and quarantines late and undated readings.

    Lateness is based on each reading's own arrival time. With a watermark, a single future-dated
    reading would close every month for all other readings.
    """

    _KEY = ("month_start", "state", "contaminant")

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        days_until_closed: int = DAYS_UNTIL_CLOSED,
    ):
        super().__init__(readings.sparkSession, folder)
        cutoff_date = F.date_add(F.add_months("month_start", 1), days_until_closed)
        is_late = F.col("received_at").cast("date") >= cutoff_date
        reason = F.when(F.isnull("month_start"), "undated").when(is_late, "late")
        with_month = readings.withColumn(
            "month_start", F.trunc(collection_date(), "month")
        )

        self._counts = (
            with_month.dropna(subset=self._KEY)
            .groupBy(*self._KEY)
            .agg(
                F.count_if(~is_late).alias("num_samples"),
                F.count_if(~is_late & is_detection()).alias("num_detections"),
                F.max(F.when(~is_late, detected_value())).alias("max_detected"),
                F.count_if(is_late).alias("num_late"),
            )
        )
        self.months = self.table("months", self._counts.schema, self._KEY)
        with_reason = with_month.select(*readings.columns, reason.alias("reason"))
        self.set_aside = ParquetSink(
            with_reason.dropna(subset="reason"), f"{folder}/set_aside"
        )

    def outputs(self) -> dict[str, ForeachBatchSink | ParquetSink]:
        return {
            "months": ForeachBatchSink(self._counts, self.months.commit, "update"),
            "set_aside": self.set_aside,
        }

    def result(self) -> DataFrame:
        return self.months.read()
