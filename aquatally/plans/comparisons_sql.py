"""DuckDB SQL equivalents of the queries in :mod:`aquatally.plans.comparisons`."""

from aquatally.plans.cleaning_sql import (
    LOCATED_SUMMARY_SQL,
    SAMPLE_SUMMARY_SQL,
    SYSTEM_ANALYSIS_TABLE_SQL,
)
from aquatally.plans.inputs_sql import (
    ANSWERS,
    READINGS,
    SIZE_CLASS,
    WATER_SYSTEMS,
    listed,
)
from aquatally.vocabulary import SOURCE_CODES


def _answer_classes(question: str, alias: str) -> str:
    return f"""(
    SELECT pwsid, CASE WHEN bool_or(response = 'Yes') THEN 'Yes'
                       WHEN bool_or(response = 'DK') THEN 'DK'
                       WHEN bool_or(response = 'No') THEN 'No' ELSE 'other' END AS {alias}
    FROM {ANSWERS} WHERE question = '{question}' AND response IS NOT NULL GROUP BY pwsid)"""


MONITORING_COVERAGE_SQL = f"""
WITH systems AS (
    SELECT state_code, population, {SIZE_CLASS} AS size_class,
           pwsid IN (SELECT pwsid FROM {READINGS}) AS sampled
    FROM {WATER_SYSTEMS}
    WHERE pwsid IS NOT NULL AND state_code IS NOT NULL
      AND pws_activity_code = 'A' AND population > 0
    QUALIFY row_number() OVER (PARTITION BY pwsid ORDER BY population DESC, state_code) = 1)
SELECT state_code, size_class, count(*) AS num_systems, sum(population) AS population_served,
       count(*) FILTER (sampled) AS num_sampled,
       coalesce(sum(population) FILTER (sampled), 0) AS population_sampled,
       population_sampled / population_served AS population_share
FROM systems GROUP BY state_code, size_class"""

SOURCE_TYPE_CONTRAST_SQL = f"""
WITH reports AS (
    SELECT pwsid, source_code,
           count(*) FILTER (question = 'PotentialPFASSourcesDetail' AND response = source_code) > 0
               AS reported
    FROM (SELECT *, unnest([{listed(SOURCE_CODES)}]) AS source_code FROM {ANSWERS})
    GROUP BY pwsid, source_code)
SELECT contaminant, source_code,
       count(*) FILTER (reported AND num_detections > 0) AS with_detected,
       count(*) FILTER (reported AND num_detections = 0) AS with_clear,
       count(*) FILTER (NOT reported AND num_detections > 0) AS without_detected,
       count(*) FILTER (NOT reported AND num_detections = 0) AS without_clear,
       (with_detected::DOUBLE + 0.5) * (without_clear + 0.5)
           / ((with_clear::DOUBLE + 0.5) * (without_detected + 0.5)) AS odds_ratio
FROM ({SAMPLE_SUMMARY_SQL}) JOIN reports USING (pwsid) GROUP BY contaminant, source_code"""

WATER_SOURCE_SIZE_BREAKDOWN_SQL = f"""
WITH systems AS (
    SELECT pwsid, population, {SIZE_CLASS} AS size,
           CASE WHEN gw_sw_code IN ('GW', 'SW') THEN gw_sw_code ELSE 'other' END AS source
    FROM {WATER_SYSTEMS} WHERE population > 0
    QUALIFY row_number() OVER (PARTITION BY pwsid ORDER BY population DESC, source) = 1)
SELECT contaminant, coalesce(source, 'ALL') AS water_source, coalesce(size, 'ALL') AS size_class,
       count(*) AS num_systems, count(*) FILTER (num_detections > 0) AS num_detecting,
       sum(population) AS population_served,
       sum(mean_concentration * population)
           / sum(population) FILTER (mean_concentration IS NOT NULL) AS mean_concentration
FROM ({SAMPLE_SUMMARY_SQL}) JOIN systems USING (pwsid) GROUP BY contaminant, CUBE (source, size)"""

SELF_REPORT_AGREEMENT_SQL = f"""
SELECT contaminant, coalesce(earlier, 'unanswered') AS prior_answer,
       coalesce(nearby, 'unanswered') AS sources_answer, count(*) AS num_systems,
       count(*) FILTER (num_detections > 0) AS num_detecting,
       num_detecting / num_systems AS detecting_share, avg(mean_concentration) AS mean_concentration
FROM ({SAMPLE_SUMMARY_SQL})
LEFT JOIN {_answer_classes("PFASOccurrence", "earlier")} USING (pwsid)
LEFT JOIN {_answer_classes("PotentialPFASSources", "nearby")} USING (pwsid)
GROUP BY 1, 2, 3"""

DETECTION_HOTSPOTS_SQL = f"""
WITH located AS MATERIALIZED (SELECT *, num_detections > 0 AS detects FROM ({LOCATED_SUMMARY_SQL})),
shares AS (
    SELECT contaminant, avg(detects::INT) AS p
    FROM (SELECT DISTINCT contaminant, pwsid, detects FROM located) GROUP BY contaminant),
tested AS (
    SELECT zip3, contaminant, n AS num_systems, k AS num_detecting, p AS overall_share,
           CASE WHEN k = 0 OR p = 1 THEN 1 ELSE least(1, greatest(1e-100, list_sum([
               exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1)
                   + i * ln(p) + (n - i) * ln(1 - p)) FOR i IN range(k, n + 1)]))) END AS p_value
    FROM (SELECT zip3, contaminant, count(*) AS n, count(*) FILTER (detects) AS k
          FROM located GROUP BY ALL) JOIN shares USING (contaminant)),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY contaminant) AS m,
           row_number() OVER (PARTITION BY contaminant ORDER BY p_value) AS place
    FROM tested)
SELECT * EXCLUDE (m, place),
       min(p_value * m / place) OVER (PARTITION BY contaminant ORDER BY place DESC) AS q_value,
       q_value < 0.05 AS hotspot
FROM ranked"""

AREA_VARIANCE_SHARES_SQL = f"""
WITH pairs AS (
    SELECT *, sum(level * w) OVER area / sum(w) OVER area AS area_level,
           sum(level * w) OVER everywhere / sum(w) OVER everywhere AS overall_level
    FROM (SELECT pwsid, zip3, contaminant, population_served AS w, ln(mean_concentration) AS level
          FROM ({SYSTEM_ANALYSIS_TABLE_SQL}) WHERE population_served > 0 AND mean_concentration > 0)
    WINDOW area AS (PARTITION BY contaminant, zip3), everywhere AS (PARTITION BY contaminant))
SELECT contaminant, num_areas, num_systems, if(among < 1e-9, 0, among) AS between_variance,
       if(inside < 1e-9, 0, inside) AS within_variance,
       between_variance / nullif(between_variance + within_variance, 0) AS between_share
FROM (SELECT contaminant, count(DISTINCT zip3) AS num_areas, count(DISTINCT pwsid) AS num_systems,
             sum(w * (area_level - overall_level) ^ 2) / sum(w) AS among,
             sum(w * (level - area_level) ^ 2) / sum(w) AS inside
      FROM pairs GROUP BY contaminant)"""
