-- What a cell passes on to its flows.
SELECT source_ip_bin, window_start, total_bytes_sent AS window_total_bytes,
       connection_count AS window_conn_count, avg_duration AS window_avg_duration,
       coalesce(anomaly_count_in_window, 0) AS window_anomaly_count, is_heavy_hitter
FROM {{flagged_cells}}
