-- Distinct 2-itemsets and their separator-free keys.
WITH parsed AS (
  SELECT line_id, batch, value,
         list_filter(list_transform(string_split(value, ', '),
                                    lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                     lambda x: x <> '') AS items
  FROM traj_lines), pos AS (
  SELECT line_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS i FROM parsed),
pairs AS (
  SELECT a.line_id, list_sort([a.item, b.item]) AS itemset
  FROM pos a JOIN pos b ON a.line_id = b.line_id AND a.i < b.i)
SELECT DISTINCT itemset, array_to_string(itemset, '') AS legacy_key FROM pairs
