SELECT * EXCLUDE (window_start)
FROM {{placed_flows}} JOIN {{cell_features}} USING (source_ip_bin, window_start)
