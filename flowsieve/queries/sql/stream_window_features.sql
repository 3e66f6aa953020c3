WITH flows AS {{timely_deliveries}}
SELECT delivery_id, row_id, packet_size, features.* EXCLUDE (is_heavy_hitter)
FROM {{placed_flows}} JOIN {{cell_features}} AS features USING (source_ip_bin, window_start)
