-- The trajectories table with the items of the saved list partner_optout removed.
WITH saved AS (
  SELECT DISTINCT regexp_replace(split_part(value, chr(9), 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item, list_name
  FROM suppress_lists),
pl AS (SELECT coalesce(list(DISTINCT item), []::VARCHAR[]) AS l FROM saved
       WHERE list_name = 'partner_optout' AND item <> '')
SELECT traj_id, user_id, day,
       CASE WHEN items IS NULL THEN NULL
            ELSE list_filter(items, lambda x: x IS NULL OR NOT list_contains(pl.l, x)) END AS items,
       source
FROM trajectories, pl
