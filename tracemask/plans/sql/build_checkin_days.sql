-- Per-user, per-day check-in trajectories in visit order.
WITH cv AS (
  SELECT DISTINCT visit_id, user_id, poi_id, ts FROM checkins WHERE poi_id IS NOT NULL),
days AS (
  SELECT user_id, (ts AT TIME ZONE 'UTC')::DATE AS day,
         list('x' || poi_id::VARCHAR ORDER BY ts, visit_id) AS items
  FROM cv GROUP BY user_id, (ts AT TIME ZONE 'UTC')::DATE)
SELECT user_id, day, items, len(items)::INT AS n_visits, array_to_string(items, ', ') AS line FROM days
