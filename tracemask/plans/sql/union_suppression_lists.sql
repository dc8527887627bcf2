-- Each saved item with the lists that name it.
WITH saved AS (
  SELECT DISTINCT regexp_replace(split_part(value, chr(9), 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item, list_name
  FROM suppress_lists), s AS (SELECT DISTINCT item, list_name FROM saved WHERE item <> '')
SELECT item, count(*)::BIGINT AS n_lists, list_sort(list(list_name)) AS lists FROM s GROUP BY item
