-- Per-user, per-day check-in trajectories with every greedy pick removed (m=2, k=5).
WITH RECURSIVE cv AS (
  SELECT DISTINCT visit_id, user_id, poi_id, ts FROM checkins WHERE poi_id IS NOT NULL),
days AS (
  SELECT user_id, (ts AT TIME ZONE 'UTC')::DATE AS day,
         list('x' || poi_id::VARCHAR ORDER BY ts, visit_id) AS items
  FROM cv GROUP BY user_id, (ts AT TIME ZONE 'UTC')::DATE),
cpos AS (SELECT user_id, day, unnest(items) AS item, unnest(generate_series(1, len(items))) AS i FROM days),
rare AS (
  SELECT list_sort([a.item, b.item]) AS itemset
  FROM cpos a JOIN cpos b ON a.user_id = b.user_id AND a.day = b.day AND a.i < b.i
  GROUP BY 1 HAVING count(*) < 5), g(step, item, gain, chosen) AS (
  SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT, []::VARCHAR[]
  UNION ALL
  (SELECT g.step + 1, u.item, count(*)::BIGINT, list_append(g.chosen, u.item)
   FROM g, rare r, unnest(r.itemset) AS u(item)
   WHERE NOT list_has_any(r.itemset, g.chosen)
   GROUP BY g.step, g.chosen, u.item
   ORDER BY count(*) DESC, u.item LIMIT 1)),
picks AS (SELECT chosen FROM g ORDER BY step DESC LIMIT 1)
SELECT user_id, day, list_filter(items, lambda x: NOT list_contains(picks.chosen, x)) AS items
FROM days, picks
