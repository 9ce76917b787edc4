"""DuckDB SQL equivalents of the queries in :mod:`aquatally.plans.mixtures`."""

from aquatally.plans.inputs_sql import CONTAMINANTS, READINGS

_SAMPLE_READINGS = (
    f"(SELECT * FROM {READINGS} WHERE pwsid IS NOT NULL AND sample_id IS NOT NULL)"
)

MIXTURE_HAZARD_INDEX_SQL = f"""
WITH ratios AS (
    SELECT pwsid, sample_id, contaminant,
           coalesce(max(concentration / screening_level)
                    FILTER (detected AND concentration > 0 AND screening_level > 0), 0) AS ratio
    FROM {_SAMPLE_READINGS} LEFT JOIN {CONTAMINANTS} USING (contaminant) GROUP BY 1, 2, 3)
SELECT pwsid, count(*) AS num_samples, avg(total) AS mean_index, max(total) AS max_index,
       count(*) FILTER (total > 1) AS num_above,
       count(*) FILTER (total > 1 AND highest <= 1) AS num_mixture_only
FROM (SELECT pwsid, sum(ratio) AS total, max(ratio) AS highest
      FROM ratios GROUP BY pwsid, sample_id)
GROUP BY pwsid"""

CONTAMINANT_COOCCURRENCE_SQL = f"""
WITH tests AS MATERIALIZED (
    SELECT pwsid, sample_id, contaminant, bool_or(detected) AS found
    FROM {_SAMPLE_READINGS} GROUP BY 1, 2, 3)
SELECT a.contaminant AS contaminant_a, b.contaminant AS contaminant_b, count(*) AS num_tested,
       count(*) FILTER (a.found) AS num_a, count(*) FILTER (b.found) AS num_b,
       count(*) FILTER (a.found AND b.found) AS num_both,
       num_both * num_tested / (num_a * num_b) AS lift,
       num_both / (num_a + num_b - num_both) AS jaccard
FROM tests a JOIN tests b USING (pwsid, sample_id) WHERE a.contaminant < b.contaminant
GROUP BY 1, 2 HAVING num_both > 0"""

FREQUENT_MIXTURES_SQL = f"""
WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT found, count(*) AS n
    FROM (SELECT list_sort(list_distinct(list(CASE WHEN detected THEN contaminant END))) AS found
          FROM {_SAMPLE_READINGS} GROUP BY pwsid, sample_id)
    GROUP BY found),
subsets(found, n, place, chosen) AS (
    SELECT found, n, 0::BIGINT, []::VARCHAR[] FROM baskets
    UNION ALL
    SELECT found, n, later, list_append(chosen, found[later])
    FROM (SELECT *, unnest(range(place + 1, len(found) + 1)) AS later FROM subsets))
SELECT array_to_string(chosen, ' + ') AS mixture, len(chosen) AS num_contaminants,
       sum(n)::BIGINT AS num_samples, sum(n) / (SELECT sum(n) FROM baskets) AS support
FROM subsets WHERE place > 0
GROUP BY chosen HAVING sum(n) >= 2 AND sum(n) * 100 >= (SELECT sum(n) FROM baskets)"""
