-- Each line with every greedy pick removed, joined with comma+space.
WITH RECURSIVE parsed AS (
  SELECT line_id, batch, value,
         list_filter(list_transform(string_split(value, ', '),
                                    lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                     lambda x: x <> '') AS items
  FROM traj_lines), pos AS (
  SELECT line_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS i FROM parsed),
pairs AS (
  SELECT a.line_id, list_sort([a.item, b.item]) AS itemset
  FROM pos a JOIN pos b ON a.line_id = b.line_id AND a.i < b.i),
rare AS (SELECT itemset FROM pairs GROUP BY itemset HAVING count(*) < 5), g(step, item, gain, chosen) AS (
  SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT, []::VARCHAR[]
  UNION ALL
  (SELECT g.step + 1, u.item, count(*)::BIGINT, list_append(g.chosen, u.item)
   FROM g, rare r, unnest(r.itemset) AS u(item)
   WHERE NOT list_has_any(r.itemset, g.chosen)
   GROUP BY g.step, g.chosen, u.item
   ORDER BY count(*) DESC, u.item LIMIT 1)),
picks AS (SELECT chosen FROM g ORDER BY step DESC LIMIT 1)
SELECT line_id, array_to_string(list_filter(items, lambda x: NOT list_contains(picks.chosen, x)), ', ') AS value
FROM parsed, picks
