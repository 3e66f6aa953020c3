WITH members AS (SELECT * FROM scored_flows WHERE is_anomaly = 1)
SELECT source_ip, min(flow_time) AS started_at, max(flow_time) AS ended_at,
       count(*) AS anomalous_flows, count(*) FILTER (prediction = -1) AS alerted_flows,
       min(flow_time) FILTER (prediction = -1) AS first_alert_at,
       (epoch_us(first_alert_at) - epoch_us(started_at)) / 1e6 AS delay_seconds
FROM {{bursts}}
GROUP BY source_ip, burst_no
