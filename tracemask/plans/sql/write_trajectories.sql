-- Text lines of the trajectories table; empty or null arrays give blank lines.
SELECT coalesce(array_to_string(list_filter(items, lambda x: x IS NOT NULL), ', '), '') AS value FROM trajectories
