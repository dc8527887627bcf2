-- Number of 3-item combinations by line length.
WITH parsed AS (
  SELECT line_id, batch, value,
         list_filter(list_transform(string_split(value, ', '),
                                    lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                     lambda x: x <> '') AS items
  FROM traj_lines), lens AS (SELECT len(items) AS n FROM parsed)
SELECT n::INT AS n_items, count(*)::BIGINT AS lines,
       (CASE WHEN n < 3 THEN 0 ELSE n * (n - 1) * (n - 2) // 6 END)::BIGINT AS per_line,
       (count(*) * CASE WHEN n < 3 THEN 0 ELSE n * (n - 1) * (n - 2) // 6 END)::BIGINT AS combinations
FROM lens GROUP BY n
