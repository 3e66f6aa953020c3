WITH ranked AS (
    SELECT period_name, is_anomaly, avg(is_anomaly) OVER ascending AS precision_here,
           (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM (SELECT *, unnest([flow_time::DATE::VARCHAR, 'all']) AS period_name FROM scored_flows)
    WHERE is_anomaly IN (0, 1)
    WINDOW ascending AS (PARTITION BY period_name ORDER BY anomaly_score)
    UNION ALL
    SELECT 'all', NULL, NULL, NULL
)
SELECT period_name, count(*) FILTER (is_anomaly = 1) AS positives,
       count(*) FILTER (is_anomaly = 0) AS negatives,
       (sum(mid_rank) FILTER (is_anomaly = 0) - negatives * (negatives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc,
       avg(precision_here) FILTER (is_anomaly = 1) AS average_precision
FROM ranked
GROUP BY period_name
