SELECT count(*) AS row_count, min(flow_time) AS first_flow_time, max(flow_time) AS last_flow_time,
       (SELECT count(*) FROM (DESCRIBE flows))::INTEGER AS column_count
FROM flows
