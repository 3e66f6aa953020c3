WITH both_sides AS (
    SELECT row_id, exported, (flow_time, is_anomaly, list_transform(
        [source_ip, destination_ip, source_port, destination_port, protocol, bytes_sent,
         bytes_received, packets_sent, packets_received, duration],
        lambda reading: CASE WHEN isfinite(reading) THEN reading + 0.0 END
    )) AS content
    FROM (SELECT *, false AS exported FROM flows UNION ALL SELECT *, true FROM warehouse_flows)
)
SELECT row_id,
       CASE WHEN NOT bool_or(exported) THEN 'insert'
            WHEN bool_and(exported) THEN 'delete'
            WHEN count(DISTINCT content) > 1 THEN 'update'
            WHEN count(*) > 2 THEN 'deduplicate'
       END AS repair_action,
       count(*) FILTER (exported) AS target_rows
FROM both_sides
GROUP BY row_id
HAVING repair_action IS NOT NULL
