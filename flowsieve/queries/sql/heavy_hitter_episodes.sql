SELECT source_ip_bin, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 5 MINUTE AS episode_end, count(*) AS window_count,
       sum(connection_count)::BIGINT AS connection_count,
       sum(total_bytes_sent) AS total_bytes_sent, max(total_bytes_sent) AS peak_bytes_sent
FROM (
    SELECT *, window_start - to_minutes(
        5 * row_number() OVER (PARTITION BY source_ip_bin ORDER BY window_start)
    ) AS island
    FROM {{heavy_hitters}}
)
GROUP BY source_ip_bin, island
