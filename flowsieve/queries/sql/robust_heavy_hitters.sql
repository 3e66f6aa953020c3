WITH cells AS {{window_aggregates}}, distances AS (
    SELECT median(total_bytes_sent) OVER () AS centre, abs(total_bytes_sent - centre) AS distance
    FROM cells
), spread AS (
    SELECT coalesce(nullif(median(distance), 0) / 0.6745, avg(distance) / 0.7979) AS deviation,
           max(centre) + 3.5 * greatest(deviation, abs(max(centre)) / 1000) AS threshold
    FROM distances
)
SELECT source_ip_bin, window_start, total_bytes_sent, connection_count, threshold
FROM cells, spread
WHERE total_bytes_sent > threshold
