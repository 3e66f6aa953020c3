WITH merged AS (SELECT * EXCLUDE (merge_action) FROM {{merge_feed}}),
versions AS (
    SELECT * FROM (FROM flows UNION ALL FROM merged) SEMI JOIN flow_feed USING (row_id)
), visited AS (
    WITH flows AS (FROM versions)
    SELECT DISTINCT source_ip_bin, window_start, true AS was_visited FROM {{placed_flows}}
), rebuilt AS (
    WITH flows AS (FROM merged) SELECT * FROM {{window_aggregates}}
)
SELECT rebuilt.*, was_visited IS NOT NULL AS touched
FROM rebuilt LEFT JOIN visited USING (source_ip_bin, window_start)
