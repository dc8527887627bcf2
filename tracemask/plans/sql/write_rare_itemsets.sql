-- Rare 2-itemsets of the trajectories table.
WITH tpos AS (
  SELECT traj_id, unnest(its) AS item, unnest(generate_series(1, len(its))) AS i
  FROM (SELECT traj_id, list_filter(items, lambda x: x IS NOT NULL) AS its FROM trajectories)),
rare AS (
  SELECT list_sort([a.item, b.item]) AS itemset, count(*)::BIGINT AS support
  FROM tpos a JOIN tpos b ON a.traj_id = b.traj_id AND a.i < b.i
  GROUP BY 1 HAVING count(*) < 5)
SELECT itemset, support FROM rare
