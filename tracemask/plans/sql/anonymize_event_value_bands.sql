-- Value-band trajectories per user and day with every greedy pick removed.
WITH RECURSIVE visits AS (
  SELECT user_id, ts::DATE AS dy, ts, event_id, 'x' || floor(value / 20)::BIGINT::VARCHAR AS item
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
vpos AS (
  SELECT user_id, dy, item, row_number() OVER (PARTITION BY user_id, dy ORDER BY ts, event_id) AS i FROM visits),
rare AS (
  SELECT list_sort([a.item, b.item]) AS itemset
  FROM vpos a JOIN vpos b ON a.user_id = b.user_id AND a.dy = b.dy AND a.i < b.i
  GROUP BY 1 HAVING count(*) < 5), g(step, item, gain, chosen) AS (
  SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT, []::VARCHAR[]
  UNION ALL
  (SELECT g.step + 1, u.item, count(*)::BIGINT, list_append(g.chosen, u.item)
   FROM g, rare r, unnest(r.itemset) AS u(item)
   WHERE NOT list_has_any(r.itemset, g.chosen)
   GROUP BY g.step, g.chosen, u.item
   ORDER BY count(*) DESC, u.item LIMIT 1)),
picks AS (SELECT chosen FROM g ORDER BY step DESC LIMIT 1),
traj AS (SELECT user_id, dy, list(item ORDER BY ts, event_id) AS items FROM visits GROUP BY user_id, dy)
SELECT user_id, dy AS day, list_filter(items, lambda x: NOT list_contains(picks.chosen, x)) AS items
FROM traj, picks
