-- The trajectories table with every greedy pick removed from items.
WITH RECURSIVE tpos AS (
  SELECT traj_id, unnest(its) AS item, unnest(generate_series(1, len(its))) AS i
  FROM (SELECT traj_id, list_filter(items, lambda x: x IS NOT NULL) AS its FROM trajectories)),
rare AS (
  SELECT list_sort([a.item, b.item]) AS itemset, count(*)::BIGINT AS support
  FROM tpos a JOIN tpos b ON a.traj_id = b.traj_id AND a.i < b.i
  GROUP BY 1 HAVING count(*) < 5), g(step, item, gain, chosen) AS (
  SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT, []::VARCHAR[]
  UNION ALL
  (SELECT g.step + 1, u.item, count(*)::BIGINT, list_append(g.chosen, u.item)
   FROM g, rare r, unnest(r.itemset) AS u(item)
   WHERE NOT list_has_any(r.itemset, g.chosen)
   GROUP BY g.step, g.chosen, u.item
   ORDER BY count(*) DESC, u.item LIMIT 1)),
picks AS (SELECT chosen FROM g ORDER BY step DESC LIMIT 1)
SELECT traj_id, user_id, day,
       CASE WHEN items IS NULL THEN NULL
            ELSE list_filter(items, lambda x: x IS NULL OR NOT list_contains(picks.chosen, x)) END AS items,
       source
FROM trajectories, picks
