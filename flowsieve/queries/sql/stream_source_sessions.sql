WITH members AS (SELECT * FROM {{timely_deliveries}} WHERE {{is_valid}})
SELECT source_ip, min(flow_time) AS started_at, max(flow_time) AS ended_at, count(*) AS flow_count,
       sum(bytes_sent) AS total_bytes_sent, sum(bytes_received) AS total_bytes_received,
       count(*) FILTER (is_anomaly = 1) AS anomaly_count
FROM {{bursts}}
GROUP BY source_ip, burst_no
