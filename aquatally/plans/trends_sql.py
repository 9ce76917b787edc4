"""DuckDB SQL equivalents of the plans in :mod:`aquatally.plans.trends`."""

from aquatally.plans.inputs_sql import (
    ANSWERS,
    CONTAMINANTS,
    FILINGS,
    POPULATIONS,
    PREFIXES,
    READINGS,
    weighted_mean,
)

_DATED_READINGS = f"(SELECT * FROM {READINGS} WHERE pwsid || contaminant IS NOT NULL AND day IS NOT NULL)"
_QUARTER_MEANS = f"""(
    SELECT pwsid, contaminant, quarter_start, avg(concentration) AS quarter_mean
    FROM {_DATED_READINGS} WHERE concentration IS NOT NULL GROUP BY 1, 2, 3)"""

QUARTERLY_AREA_TREND_SQL = f"""
WITH quarters AS MATERIALIZED (
    SELECT zip3, contaminant, quarter_start, count(*) AS num_systems,
           {weighted_mean("quarter_mean")} AS mean_concentration
    FROM {_QUARTER_MEANS} JOIN {PREFIXES} USING (pwsid) JOIN {POPULATIONS} USING (pwsid)
    GROUP BY 1, 2, 3)
SELECT now.*, q.mean_concentration AS previous_quarter_mean,
       y.mean_concentration AS previous_year_mean
FROM quarters now
LEFT JOIN quarters q ON q.zip3 = now.zip3 AND q.contaminant = now.contaminant
    AND q.quarter_start = now.quarter_start - INTERVAL 3 MONTH
LEFT JOIN quarters y ON y.zip3 = now.zip3 AND y.contaminant = now.contaminant
    AND y.quarter_start = now.quarter_start - INTERVAL 12 MONTH"""

RUNNING_ANNUAL_AVERAGE_SQL = f"""
SELECT * EXCLUDE (screening_level), avg(quarter_mean) OVER last_year AS annual_average,
       count(*) OVER last_year AS num_quarters, annual_average > screening_level AS above_level
FROM (SELECT pwsid, facility_id, contaminant, quarter_start, screening_level,
             avg(concentration) AS quarter_mean
      FROM {_DATED_READINGS} JOIN {CONTAMINANTS} USING (contaminant)
      WHERE facility_id IS NOT NULL AND concentration IS NOT NULL AND screening_level > 0
      GROUP BY ALL)
WINDOW last_year AS (PARTITION BY pwsid, facility_id, contaminant ORDER BY quarter_start
                     RANGE BETWEEN INTERVAL 9 MONTH PRECEDING AND CURRENT ROW)"""

DETECTION_STREAKS_SQL = f"""
WITH days AS (
    SELECT pwsid, facility_id, contaminant, day, bool_or(detected) AS positive,
           max(concentration) FILTER (detected) AS peak
    FROM {_DATED_READINGS} WHERE facility_id IS NOT NULL GROUP BY 1, 2, 3, 4),
runs AS (
    SELECT *, max(day) OVER (PARTITION BY pwsid, facility_id, contaminant) AS latest,
           row_number() OVER (PARTITION BY pwsid, facility_id, contaminant ORDER BY day)
           - row_number() OVER (PARTITION BY pwsid, facility_id, contaminant, positive ORDER BY day)
               AS run
    FROM days)
SELECT pwsid, facility_id, contaminant, min(day) AS first_date, max(day) AS last_date,
       count(*) AS num_dates, max(peak) AS peak_value, max(day) = max(latest) AS ongoing
FROM runs WHERE positive GROUP BY pwsid, facility_id, contaminant, run HAVING count(*) >= 2"""

CONCENTRATION_TRENDS_SQL = f"""
SELECT pwsid, contaminant, count(*) AS num_days, count(*) FILTER (positive) AS num_positive_days,
       min(day) AS first_date, max(day) AS last_date,
       exp(covar_pop(level, years) / var_pop(years)) AS annual_factor,
       CASE WHEN max(level) - min(level) > 1e-12 THEN corr(level, years) ** 2 END AS r_squared
FROM (SELECT pwsid, contaminant, day, (day - DATE '2000-01-01') / 365.25 AS years,
             ln(avg(concentration)) AS level, bool_or(detected) AS positive
      FROM {_DATED_READINGS} WHERE concentration > 0 GROUP BY 1, 2, 3)
GROUP BY pwsid, contaminant HAVING num_positive_days >= 4 AND last_date - first_date >= 180"""

REPORTING_DELAYS_SQL = f"""
SELECT state, quarter_start, count(*) AS num_readings, count(*) - count(days) AS num_without_delay,
       avg(days) AS mean_days, median(days) AS median_days, quantile_cont(days, 0.95) AS p95_days,
       max(days) AS max_days
FROM (SELECT *, CASE WHEN received_at >= day THEN received_at::DATE - day END AS days
      FROM {READINGS})
GROUP BY state, quarter_start"""

TREATMENT_BEFORE_AFTER_SQL = f"""
WITH starts AS (
    SELECT pwsid, min(day) AS treatment_start
    FROM {_DATED_READINGS} SEMI JOIN (SELECT * FROM {ANSWERS} WHERE treats) USING (pwsid, sample_id)
    GROUP BY pwsid)
SELECT pwsid, contaminant, treatment_start,
       count(concentration) FILTER (day < treatment_start) AS num_before,
       count(concentration) FILTER (day >= treatment_start) AS num_after,
       avg(concentration) FILTER (day < treatment_start) AS mean_before,
       avg(concentration) FILTER (day >= treatment_start) AS mean_after
FROM {_DATED_READINGS} JOIN starts USING (pwsid) GROUP BY 1, 2, 3 HAVING num_before > 0 AND num_after > 0"""

EXPOSURE_AS_OF_POPULATION_SQL = f"""
WITH last_of_day AS (
    SELECT pwsid, effective_date, CASE WHEN population > 0 THEN population END AS weight
    FROM {FILINGS} WHERE effective_date IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY pwsid, effective_date))
SELECT contaminant, quarter_start, count(weight) AS num_weighted,
       count(*) - count(weight) AS num_unweighted, coalesce(sum(weight), 0) AS population_served,
       sum(quarter_mean * weight) / sum(weight) AS mean_concentration
FROM {_QUARTER_MEANS} means
ASOF LEFT JOIN last_of_day f ON means.pwsid = f.pwsid AND quarter_start >= effective_date
GROUP BY contaminant, quarter_start"""
