SELECT source_ip_bin, window_start, sum(bytes_sent) AS total_bytes_sent,
       count(*) AS connection_count, threshold
FROM {{valid_deliveries}}, {{heavy_hitter_threshold}}
GROUP BY ALL
HAVING total_bytes_sent > threshold
