SELECT 'time' AS lookup_name, * FROM flows
WHERE flow_time >= TIMESTAMP '2024-01-03 00:00:00' AND flow_time < TIMESTAMP '2024-01-03 01:00:00'
UNION ALL
SELECT 'source', * FROM flows WHERE source_ip = 0.25
UNION ALL
SELECT 'label', * FROM flows WHERE is_anomaly = 1
