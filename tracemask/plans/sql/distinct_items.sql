-- Distinct comma-or-space tokens of each line, sorted.
WITH t AS (SELECT line_id, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v FROM traj_lines)
SELECT line_id, list_sort(list_distinct(list_filter(regexp_split_to_array(v, '[, ]+'), lambda x: x <> ''))) AS items
FROM t
