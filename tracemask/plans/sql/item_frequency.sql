-- Occurrences of each item and lines containing it.
WITH parsed AS (
  SELECT line_id, batch, value,
         list_filter(list_transform(string_split(value, ', '),
                                    lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                     lambda x: x <> '') AS items
  FROM traj_lines), occ AS (SELECT line_id, unnest(items) AS item FROM parsed)
SELECT item, count(*)::BIGINT AS occurrences, count(DISTINCT line_id)::BIGINT AS lines FROM occ GROUP BY item
