-- Rare sets of one or two distinct items, counted per trajectory.
WITH d AS (SELECT traj_id, list_distinct(list_filter(items, lambda x: x IS NOT NULL)) AS its FROM trajectories),
e AS (SELECT traj_id, unnest(its) AS item FROM d),
singles AS (SELECT [item] AS itemset, 1 AS size, count(*)::BIGINT AS support FROM e GROUP BY item),
pairs AS (SELECT [a.item, b.item] AS itemset, 2 AS size, count(*)::BIGINT AS support
          FROM e a JOIN e b ON a.traj_id = b.traj_id AND a.item < b.item GROUP BY a.item, b.item)
SELECT itemset, size::INT AS size, support FROM (SELECT * FROM singles UNION ALL SELECT * FROM pairs) WHERE support < 5
