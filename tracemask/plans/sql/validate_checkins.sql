-- Problem reasons per visit.
WITH f AS (
  SELECT c.visit_id,
         c.poi_id IS NULL AS null_poi,
         c.poi_id IS NOT NULL AND p.poi_id IS NULL AS unknown_poi,
         coalesce(c.received_ts < c.ts, false) AS clock_skew
  FROM checkins c LEFT JOIN (SELECT DISTINCT poi_id FROM pois) p ON c.poi_id = p.poi_id),
v AS (
  SELECT visit_id, count(*) AS n, bool_or(null_poi) AS null_poi, bool_or(unknown_poi) AS unknown_poi,
         bool_or(clock_skew) AS clock_skew
  FROM f GROUP BY visit_id)
SELECT visit_id, 'null_poi' AS reason FROM v WHERE null_poi
UNION ALL SELECT visit_id, 'unknown_poi' FROM v WHERE unknown_poi
UNION ALL SELECT visit_id, 'duplicate' FROM v WHERE n > 1
UNION ALL SELECT visit_id, 'clock_skew' FROM v WHERE clock_skew
