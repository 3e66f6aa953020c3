WITH verdicts AS (
    SELECT sigma, source_ip_bin, window_start, is_anomaly,
           varies AND total_bytes_sent > mean_bytes + sigma * stddev_bytes AS flagged
    FROM (SELECT unnest([1, 1.5, 2, 2.5, 3, 4])::DOUBLE AS sigma)
    LEFT JOIN (
        SELECT * FROM {{placed_flows}} JOIN {{flagged_cells}} USING (source_ip_bin, window_start)
    ) ON true
), outcomes AS (
    SELECT sigma, count(DISTINCT (source_ip_bin, window_start)) FILTER (flagged) AS heavy_cells,
           count(*) FILTER (flagged) AS flagged_flows,
           count(*) FILTER (flagged AND is_anomaly = 1) AS tp,
           count(*) FILTER (flagged AND is_anomaly = 0) AS fp,
           count(*) FILTER (NOT flagged AND is_anomaly = 1) AS fn
    FROM verdicts
    GROUP BY sigma
)
SELECT * FROM {{detection_scores}}
