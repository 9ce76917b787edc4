"""Streaming alerts for screening level exceedances and detections in treated water."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquatally.functions.answers import reports_treatment
from aquatally.functions.readings import detected_value, is_detection
from aquatally.operators.exposure import get_screening_levels
from aquatally.sources.schemas import SAMPLE_KEY, SUMMARY_KEY
from aquatally.streaming.job import ParquetSink, ForeachBatchSink, StreamingJob
from aquatally.workspace import cached

_VALUE_COLUMN = "analytical_result_value"

# Maximum difference in arrival time for a detection and an answer to match.
MATCH_WINDOW = timedelta(days=30)

# Margin for daylight saving transitions in the session time zone, which can shift event times.
_TIMEZONE_MARGIN = timedelta(days=1)


class ExceedanceAlertJob(StreamingJob):
    """Opens an alert on a system's first screening level exceedance; a second sample confirms it.

    Each alert stores the first exceedance from each of its two earliest samples. Stored events are
    re-ranked with every batch, so late-arriving results are still ordered correctly.
    """

    def __init__(self, readings: DataFrame, contaminants: DataFrame, folder: str):
        super().__init__(readings.sparkSession, folder)
        event = F.struct(
            "received_at", "seq", "sample_id", F.col(_VALUE_COLUMN).alias("value")
        )
        self._exceedances = (
            readings.dropna(subset=SAMPLE_KEY)
            .join(get_screening_levels(contaminants), "contaminant")
            .filter(detected_value() > F.col("screening_level"))
            .select(
                *SUMMARY_KEY,
                event.alias("event"),
                F.col(_VALUE_COLUMN).alias("peak_value"),
            )
        )
        alerts = self._exceedances.selectExpr(
            *SUMMARY_KEY, "array(event) AS events", "peak_value"
        )
        self.alerts = self.table("alerts", alerts.schema, SUMMARY_KEY)

    def outputs(self) -> dict[str, ForeachBatchSink | ParquetSink]:
        return {"alerts": ForeachBatchSink(self._exceedances, self._apply)}

    def result(self) -> DataFrame:
        first_event = F.get("events", 0)
        second_event = F.get("events", 1)
        return self.alerts.read().select(
            *SUMMARY_KEY,
            first_event["sample_id"].alias("first_sample_id"),
            first_event["value"].alias("first_value"),
            second_event["sample_id"].alias("confirming_sample_id"),
            F.when(second_event.isNull(), "open")
            .otherwise("confirmed")
            .alias("alert_status"),
            "peak_value",
        )

    def _apply(self, exceedances: DataFrame, batch_id: int) -> None:
        with cached(exceedances):
            affected_keys = exceedances.select(*SUMMARY_KEY).distinct()
            stored_alerts = self.alerts.read().join(
                affected_keys, list(SUMMARY_KEY), "left_semi"
            )
            stored_events = stored_alerts.select(
                *SUMMARY_KEY, F.explode("events"), "peak_value"
            )
            self.alerts.commit(
                _build_alerts(exceedances.union(stored_events)), batch_id
            )


def _build_alerts(exceedances: DataFrame) -> DataFrame:
    """Return the peak value and the first event of each of the two earliest samples per key.

    Spark applies the rank limit within each task before the shuffle, so hot keys do not cause skew.
    """
    peak_value = F.max("peak_value").alias("peak_value")
    first_events = exceedances.groupBy(*SUMMARY_KEY, "event.sample_id").agg(
        F.min("event").alias("event")
    )
    sample_rank = F.row_number().over(Window.partitionBy(*SUMMARY_KEY).orderBy("event"))
    return (
        first_events.withColumn("place", sample_rank)
        .filter("place <= 2")
        .groupBy(*SUMMARY_KEY)
        .agg(F.sort_array(F.collect_list("event")).alias("events"))
        .join(exceedances.groupBy(*SUMMARY_KEY).agg(peak_value), list(SUMMARY_KEY))
    )


class DetectionsDespiteTreatmentJob(StreamingJob):
    """Joins each detection to the answers that report its sample as treated.

    Either stream may be arbitrarily far ahead of the other, and by default rows match no matter
    how late they arrive. ``max_disorder`` bounds how far a row is expected to lag behind earlier
    batches of its own stream; it enables watermarks so the join can evict expired state. Rows that
    exceed the bound may miss matches and are written to ``late_rows`` for review.
    The join key is salted to distribute each sample's detections across ``num_salts`` buckets.
    """

    def __init__(
        self,
        readings: DataFrame,
        answers: DataFrame,
        folder: str,
        max_disorder: timedelta | None = None,
        num_salts: int = 8,
    ):
        super().__init__(readings.sparkSession, folder)
        detections = _prepare_join_side(
            readings.filter(is_detection()), "reading", max_disorder
        )
        treatments = _prepare_join_side(
            answers.filter(reports_treatment()), "answer", max_disorder
        )
        detection_salt = F.pmod(F.hash("reading_seq"), F.lit(num_salts))
        all_salts = F.explode(F.lit(list(range(num_salts))))
        join_window = F.lit(MATCH_WINDOW + _TIMEZONE_MARGIN)
        matches = (
            detections.withColumn("salt", detection_salt)
            .join(treatments.withColumn("salt", all_salts), [*SAMPLE_KEY, "salt"])
            .filter(F.col("answer_time") >= F.col("reading_time") - join_window)
            .filter(F.col("answer_time") <= F.col("reading_time") + join_window)
            .filter(
                F.expr("abs(reading_received_at - answer_received_at)")
                <= F.lit(MATCH_WINDOW)
            )
            .select(
                "reading_seq",
                "answer_seq",
                *SAMPLE_KEY,
                "contaminant",
                _VALUE_COLUMN,
                "response",
            )
        )
        arrivals = _arrivals(detections, "reading").union(
            _arrivals(treatments, "answer")
        )
        self._matches = matches
        self._arrivals = arrivals
        self._max_disorder = max_disorder
        self.matches = self.table("matches", matches.schema)
        self.late_rows = self.table("late_rows", arrivals.schema)
        self._newest = self.table(
            "newest", arrivals["side", "received_at"].schema, ["side"]
        )

    def outputs(self) -> dict[str, ForeachBatchSink | ParquetSink]:
        if self._max_disorder is None:
            return {"matches": ForeachBatchSink(self._matches, self.matches.commit)}
        combined = self._matches.unionByName(self._arrivals, allowMissingColumns=True)
        return {"matches": ForeachBatchSink(combined, self._apply)}

    def result(self) -> DataFrame:
        return self.matches.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_max = self._newest.read(as_of=batch_id - 1)
        with cached(batch):
            self.matches.commit(batch.filter("side IS NULL"), batch_id)
            arrivals = batch.filter("side IS NOT NULL")
            joined = arrivals.join(
                F.broadcast(previous_max.toDF("side", "newest")), "side"
            )
            is_late = F.col("received_at") < F.col("newest") - F.lit(self._max_disorder)
            self.late_rows.commit(joined.filter(is_late), batch_id)
            by_side = previous_max.union(
                arrivals.select(*previous_max.columns)
            ).groupBy("side")
            self._newest.commit(
                by_side.agg(F.max("received_at").alias("received_at")), batch_id
            )


def _arrivals(stream: DataFrame, prefix: str) -> DataFrame:
    unprefixed_columns = (
        f"{prefix}_{name} AS {name}" for name in ("seq", "received_at")
    )
    return stream.selectExpr(f"'{prefix}' AS side", *unprefixed_columns, *SAMPLE_KEY)


def _prepare_join_side(
    stream: DataFrame, prefix: str, max_disorder: timedelta | None
) -> DataFrame:
    """Prefix ambiguous columns and add the time-zone-aware event time that watermarks require."""
    # The watermark starts at the Unix epoch and would immediately drop any earlier rows.
    event_time = F.expr("greatest(timestamp(received_at), TIMESTAMP '1970-01-03')")
    df = stream.dropna(subset=SAMPLE_KEY).withColumn(f"{prefix}_time", event_time)
    df = df.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in ("seq", "received_at")}
    )
    if max_disorder is None:
        return df
    delay_seconds = round((max_disorder + _TIMEZONE_MARGIN).total_seconds())
    return df.withWatermark(f"{prefix}_time", f"{delay_seconds} seconds")
