WITH merged AS (SELECT * EXCLUDE (merge_action) FROM {{merge_feed}})
SELECT * FROM (WITH flows AS (FROM merged) SELECT * FROM {{build_processed_traffic}})
