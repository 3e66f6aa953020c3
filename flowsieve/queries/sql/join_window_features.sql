SELECT delivery_id, row_id, source_ip_bin, window_start,
       coalesce(COLUMNS('window_(?:total|conn|avg|anomaly)_.*|is_heavy_hitter'), 0) AS '\0'
FROM {{valid_deliveries}} LEFT JOIN {{cell_features}} USING (source_ip_bin, window_start)
