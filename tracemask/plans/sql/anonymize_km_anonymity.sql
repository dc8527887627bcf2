-- The trajectories table with the k^m picks (sets of one or two distinct items, k=5) removed.
WITH RECURSIVE d AS (SELECT traj_id, list_distinct(list_filter(items, lambda x: x IS NOT NULL)) AS its FROM trajectories),
e AS (SELECT traj_id, unnest(its) AS item FROM d),
pairs AS (SELECT [a.item, b.item] AS itemset, count(*) AS support
          FROM e a JOIN e b ON a.traj_id = b.traj_id AND a.item < b.item GROUP BY a.item, b.item), singles AS (SELECT [item] AS itemset, count(*) AS support FROM e GROUP BY item),
rare AS (SELECT itemset FROM singles WHERE support < 5 UNION ALL SELECT itemset FROM pairs WHERE support < 5),
g(step, item, gain, chosen) AS (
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
