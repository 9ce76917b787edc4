"""DuckDB SQL equivalents of the queries in :mod:`aquatally.plans.networks`."""

from aquatally.plans.inputs_sql import POPULATIONS, READINGS, ZIPS
from aquatally.plans.quality_sql import UNREPAIRED_ROWS


def _build_propagation_pass_sql(number: int) -> str:
    return f"""
    pass_{number} AS MATERIALIZED (
        SELECT pwsid, sampled,
               CASE WHEN sampled THEN detection_rate ELSE nearby END AS detection_rate,
               coalesce(first_round, CASE WHEN nearby IS NOT NULL THEN {number} END) AS first_round
        FROM pass_{number - 1} JOIN (
            SELECT pwsid, avg(zip_rate) AS nearby
            FROM (SELECT pwsid, avg(detection_rate) OVER (PARTITION BY zip5) AS zip_rate
                  FROM zips JOIN pass_{number - 1} USING (pwsid))
            GROUP BY pwsid) USING (pwsid))"""


SERVICE_NETWORKS_SQL = f"""
WITH RECURSIVE zips AS MATERIALIZED {ZIPS},
reach(zip5, lowest) AS (
    SELECT zip5, min(pwsid) FROM zips GROUP BY zip5
    UNION
    SELECT far.zip5, lowest FROM reach JOIN zips near USING (zip5) JOIN zips far USING (pwsid)),
labelled AS (
    SELECT pwsid, zip5, network_id
    FROM zips JOIN (SELECT zip5, min(lowest) AS network_id FROM reach GROUP BY zip5) USING (zip5))
SELECT pwsid, network_id, count(*) OVER (PARTITION BY network_id) AS num_systems, num_zips,
       coalesce(sum(population) OVER (PARTITION BY network_id), 0) AS population_served
FROM (SELECT DISTINCT pwsid, network_id FROM labelled)
JOIN (SELECT network_id, count(DISTINCT zip5) AS num_zips FROM labelled GROUP BY network_id)
    USING (network_id)
LEFT JOIN {POPULATIONS} USING (pwsid)"""

PROPAGATE_STATE_CODES_SQL = f"""
WITH RECURSIVE placed AS MATERIALIZED {UNREPAIRED_ROWS},
own AS MATERIALIZED (SELECT zip3, min(state) FILTER (NOT coded) AS state FROM placed GROUP BY zip3),
links AS MATERIALIZED (SELECT DISTINCT pwsid, zip3 FROM placed),
steps AS MATERIALIZED (
    SELECT DISTINCT a.zip3, b.zip3 AS next FROM links a JOIN links b USING (pwsid)
    WHERE b.zip3 IN (SELECT zip3 FROM own WHERE state IS NULL)),
walks(zip3, state, hops) AS (
    SELECT zip3, state, 0::BIGINT FROM own WHERE state IS NOT NULL
    UNION
    SELECT next, state, hops + 1 FROM walks JOIN steps USING (zip3)
    WHERE hops < (SELECT count(*) FROM own WHERE state IS NULL))
SELECT zip3, first(walks.state ORDER BY hops, walks.state) AS state, min(hops) AS hops
FROM own LEFT JOIN walks USING (zip3) GROUP BY zip3"""

SPREAD_DETECTION_ESTIMATES_SQL = f"""
WITH zips AS MATERIALIZED {ZIPS},
pass_0 AS MATERIALIZED (
    SELECT pwsid, rate IS NOT NULL AS sampled, rate AS detection_rate,
           CASE WHEN sampled THEN 0::BIGINT END AS first_round
    FROM (SELECT DISTINCT pwsid FROM zips)
    LEFT JOIN (SELECT pwsid, avg(detected::INT) AS rate FROM {READINGS} GROUP BY 1) USING (pwsid)),
{", ".join(map(_build_propagation_pass_sql, range(1, 11)))}
SELECT * FROM pass_10"""
