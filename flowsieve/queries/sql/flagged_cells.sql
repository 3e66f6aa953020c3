-- Every cell with the statistics of all cells and its heavy-hitter flag.
SELECT *, (varies AND total_bytes_sent > mean_bytes + 2 * stddev_bytes)::INTEGER AS is_heavy_hitter
FROM (
    SELECT *, avg(total_bytes_sent) OVER () AS mean_bytes,
           stddev_pop(total_bytes_sent) OVER () AS stddev_bytes,
           min(total_bytes_sent) OVER () < max(total_bytes_sent) OVER () AS varies
    FROM {{window_aggregates}}
)
