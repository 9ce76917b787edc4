"""DuckDB SQL equivalents of the final results of :mod:`aquatally.plans.streams`."""

from aquatally.plans.cleaning_sql import SAMPLE_SUMMARY_SQL
from aquatally.plans.inputs_sql import (
    ANSWERS,
    CONTAMINANTS,
    POPULATIONS,
    PREFIXES,
    READINGS,
    weighted_mean,
)
from aquatally.sources.schemas import RESULT_COLUMNS

STREAM_SAMPLE_SUMMARY_SQL = SAMPLE_SUMMARY_SQL

STREAM_DISTINCT_READINGS_SQL = (
    f"SELECT DISTINCT {', '.join(RESULT_COLUMNS)} FROM {READINGS}"
)

STREAM_AREA_EXPOSURE_SQL = f"""
SELECT zip3, contaminant, count(*) AS num_systems, sum(num_samples)::BIGINT AS num_samples,
       {weighted_mean("detection_rate")} AS detection_rate,
       {weighted_mean("mean_concentration")} AS mean_concentration
FROM ({SAMPLE_SUMMARY_SQL}) JOIN {PREFIXES} USING (pwsid) JOIN {POPULATIONS} USING (pwsid)
GROUP BY zip3, contaminant"""

STREAM_MONTHLY_DETECTIONS_SQL = f"""
SELECT date_trunc('month', day)::DATE AS month_start, state, contaminant,
       count(*) FILTER (NOT late) AS num_samples,
       count(*) FILTER (NOT late AND detected) AS num_detections,
       max(concentration) FILTER (NOT late AND detected) AS max_detected,
       count(*) FILTER (late) AS num_late
FROM (SELECT *, received_at >= last_day(day) + INTERVAL 91 DAY AS late FROM {READINGS})
WHERE state || contaminant IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_EXCEEDANCE_ALERTS_SQL = f"""
WITH exceedances AS (
    SELECT *, first(sample_id) OVER (PARTITION BY pwsid, contaminant ORDER BY received_at, seq)
                  AS first_sample_id
    FROM {READINGS} JOIN {CONTAMINANTS} USING (contaminant)
    WHERE pwsid || sample_id IS NOT NULL AND detected
      AND screening_level > 0 AND concentration > screening_level)
SELECT pwsid, contaminant, first_sample_id,
       first(concentration ORDER BY received_at, seq) AS first_value,
       first(sample_id ORDER BY received_at, seq) FILTER (sample_id <> first_sample_id)
           AS confirming_sample_id,
       CASE WHEN confirming_sample_id IS NULL THEN 'open' ELSE 'confirmed' END AS alert_status,
       max(concentration) AS peak_value
FROM exceedances GROUP BY pwsid, contaminant, first_sample_id"""

STREAM_DETECTIONS_DESPITE_TREATMENT_SQL = f"""
SELECT r.seq AS reading_seq, a.seq AS answer_seq, pwsid, sample_id, contaminant,
       analytical_result_value, response
FROM {READINGS} r JOIN {ANSWERS} a USING (pwsid, sample_id)
WHERE detected AND treats
  AND a.received_at >= r.received_at - INTERVAL 720 HOUR
  AND a.received_at <= r.received_at + INTERVAL 720 HOUR"""
