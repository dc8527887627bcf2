-- Lines breaking the text format with the first failing reason.
WITH p AS (
  SELECT line_id, batch, value,
         list_transform(string_split(value, ', '),
                        lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS pieces
  FROM traj_lines),
r AS (
  SELECT line_id, batch, value,
    CASE WHEN len(list_filter(pieces, lambda x: x <> '')) = 0 THEN 'blank'
         WHEN len(list_filter(pieces, lambda x: x = '')) > 0 THEN 'empty_item'
         WHEN len(list_filter(pieces, lambda x: contains(x, ','))) > 0 THEN 'merged_item'
         WHEN len(list_filter(pieces, lambda x: NOT regexp_full_match(x, 'x[0-9]+'))) > 0 THEN 'bad_item'
    END AS reason
  FROM p)
SELECT line_id, batch, value, reason FROM r WHERE reason IS NOT NULL
