SELECT date_trunc('hour', flow_time) AS hour_start, count(*) FILTER (NOT exported) AS source_rows,
       count(*) FILTER (exported) AS target_rows,
       count(DISTINCT row_id) FILTER (exported) AS target_ids,
       target_rows - source_rows AS row_difference,
       ['short', 'match', 'excess'][sign(row_difference) + 2] AS status
FROM (
    SELECT row_id, flow_time, false AS exported FROM flows
    UNION ALL
    SELECT row_id, flow_time, true FROM warehouse_flows
)
GROUP BY hour_start
