-- Rare 2-itemsets before and after covering by the saved list policy_sensitive_sites.
WITH parsed AS (
  SELECT line_id, batch, value,
         list_filter(list_transform(string_split(value, ', '),
                                    lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                     lambda x: x <> '') AS items
  FROM traj_lines), pos AS (
  SELECT line_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS i FROM parsed),
pairs AS (
  SELECT a.line_id, list_sort([a.item, b.item]) AS itemset
  FROM pos a JOIN pos b ON a.line_id = b.line_id AND a.i < b.i), support AS (SELECT itemset, count(*)::BIGINT AS support FROM pairs GROUP BY itemset), rare AS (SELECT itemset, support FROM support WHERE support < 5), saved AS (
  SELECT DISTINCT regexp_replace(split_part(value, chr(9), 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item, list_name
  FROM suppress_lists),
picks AS (SELECT DISTINCT item FROM saved WHERE list_name = 'policy_sensitive_sites' AND item <> ''),
pl AS (SELECT coalesce(list(item), []::VARCHAR[]) AS l FROM picks)
SELECT (SELECT count(*) FROM rare)::BIGINT AS rare,
       (SELECT count(*) FROM rare, pl WHERE NOT list_has_any(itemset, pl.l))::BIGINT AS uncovered,
       (SELECT count(*) FROM picks)::BIGINT AS picks
