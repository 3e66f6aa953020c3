SELECT source_ip_bin, date_trunc('minute', flow_time) - to_minutes(back) AS window_start,
       sum(bytes_sent) AS total_bytes_sent, sum(bytes_received) AS total_bytes_received,
       count(*) AS connection_count, avg(duration) AS avg_duration,
       avg(packets_sent) AS avg_packets_sent, max(bytes_sent) AS max_bytes_sent,
       sum(is_anomaly)::BIGINT AS anomaly_count_in_window
FROM (SELECT * EXCLUDE (window_start), unnest(range(5)) AS back FROM {{placed_flows}})
GROUP BY ALL
