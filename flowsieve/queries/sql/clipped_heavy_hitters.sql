WITH RECURSIVE cells AS MATERIALIZED {{window_aggregates}},
limits(round_no, upper, threshold) AS (
    SELECT 0, 'inf'::DOUBLE, 'inf'::DOUBLE
    UNION ALL
    SELECT round_no + 1, threshold, avg(total_bytes_sent) + 2 * stddev_pop(total_bytes_sent) AS next
    FROM limits JOIN cells ON total_bytes_sent <= threshold
    GROUP BY round_no, threshold
    HAVING max(total_bytes_sent) > greatest(next, min(total_bytes_sent))
)
SELECT source_ip_bin, window_start, total_bytes_sent, round_no, threshold
FROM cells JOIN limits ON total_bytes_sent > threshold AND total_bytes_sent <= upper
