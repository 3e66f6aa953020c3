SELECT source_ip_bin, window_start,
       row_number() OVER (cell ORDER BY sum(bytes_sent) DESC, source_ip)::INTEGER AS source_rank,
       source_ip, sum(bytes_sent) AS source_bytes, count(*) AS source_flows,
       total_bytes_sent AS cell_bytes, count(*) OVER cell AS cell_sources
FROM {{placed_flows}} JOIN {{heavy_hitters}} USING (source_ip_bin, window_start)
GROUP BY source_ip_bin, window_start, source_ip, total_bytes_sent
WINDOW cell AS (PARTITION BY source_ip_bin, window_start)
QUALIFY source_rank <= 3
