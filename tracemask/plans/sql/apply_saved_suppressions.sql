-- Lines with the items of the saved list run_2026_02_m2_k5 removed.
WITH parsed AS (
  SELECT line_id, batch, value,
         list_filter(list_transform(string_split(value, ', '),
                                    lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                     lambda x: x <> '') AS items
  FROM traj_lines), saved AS (
  SELECT DISTINCT regexp_replace(split_part(value, chr(9), 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item, list_name
  FROM suppress_lists),
pl AS (SELECT coalesce(list(DISTINCT item), []::VARCHAR[]) AS l FROM saved
       WHERE list_name = 'run_2026_02_m2_k5' AND item <> '')
SELECT line_id, array_to_string(list_filter(items, lambda x: NOT list_contains(pl.l, x)), ', ') AS value
FROM parsed, pl
