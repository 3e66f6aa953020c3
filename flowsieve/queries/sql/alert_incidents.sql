WITH members AS {{write_alerts}}
SELECT source_ip, min(flow_time) AS started_at, max(flow_time) AS ended_at, count(*) AS alert_count,
       count(*) FILTER (is_anomaly = 1) AS confirmed_count,
       count(DISTINCT destination_ip) AS distinct_destinations, min(anomaly_score) AS worst_score,
       first(row_id ORDER BY anomaly_score, row_id) AS worst_row_id
FROM {{bursts}}
GROUP BY source_ip, burst_no
