SELECT row_number() OVER (ORDER BY total_bytes_sent DESC, source_ip_bin, window_start)::INTEGER
           AS top_rank,
       source_ip_bin, window_start, total_bytes_sent, connection_count, is_heavy_hitter
FROM {{flagged_cells}}
QUALIFY top_rank <= 5
