SELECT source_ip_bin, window_start, total_bytes_sent, count(*) OVER earlier AS baseline_cells,
       CASE WHEN baseline_cells >= 3
            THEN avg(total_bytes_sent) OVER earlier + 2 * stddev_pop(total_bytes_sent) OVER earlier
       END AS baseline_threshold,
       coalesce(total_bytes_sent > baseline_threshold
                AND total_bytes_sent > min(total_bytes_sent) OVER earlier, false) AS above_baseline
FROM {{window_aggregates}}
WINDOW earlier AS (
    PARTITION BY source_ip_bin ORDER BY window_start
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING
)
