"""DuckDB SQL equivalents of the non-approximate queries in :mod:`aquatally.plans.distributions`."""

from aquatally.plans.cleaning_sql import SAMPLE_SUMMARY_SQL
from aquatally.plans.inputs_sql import POPULATIONS, READINGS

POPULATION_WEIGHTED_QUANTILES_SQL = f"""
SELECT contaminant, count(*) AS num_systems, sum(population) AS population_served,
       min(mean_concentration) FILTER (reached * 100 >= total * 50) AS p50,
       min(mean_concentration) FILTER (reached * 100 >= total * 90) AS p90,
       min(mean_concentration) FILTER (reached * 100 >= total * 99) AS p99
FROM (SELECT *, sum(population) OVER (PARTITION BY contaminant) AS total,
             sum(population) OVER (PARTITION BY contaminant ORDER BY mean_concentration) AS reached
      FROM ({SAMPLE_SUMMARY_SQL}) JOIN {POPULATIONS} USING (pwsid)
      WHERE mean_concentration IS NOT NULL)
GROUP BY contaminant"""

CENSORED_DISTRIBUTION_CURVE_SQL = f"""
WITH levels AS (
    SELECT contaminant, CASE WHEN detected THEN concentration ELSE mrl END AS detected_value,
           count(*) FILTER (detected) AS num_detections, count(*) AS n
    FROM {READINGS} WHERE contaminant IS NOT NULL AND detected_value > 0 GROUP BY 1, 2),
counted AS (
    SELECT * EXCLUDE (n),
           (sum(n) OVER (PARTITION BY contaminant ORDER BY detected_value))::BIGINT
               AS num_at_or_below
    FROM levels)
SELECT *, coalesce(product(1 - num_detections / num_at_or_below) OVER (
              PARTITION BY contaminant ORDER BY detected_value
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS cumulative_share
FROM counted WHERE num_detections > 0"""
