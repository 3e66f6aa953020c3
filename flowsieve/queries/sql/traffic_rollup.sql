SELECT grain, date_trunc(grain, flow_time)::TIMESTAMP AS period_start, source_ip_bin,
       count(*) AS connection_count, sum(bytes_sent) AS total_bytes_sent,
       sum(bytes_received) AS total_bytes_received, max(bytes_sent) AS max_bytes_sent,
       avg(duration) AS avg_duration, count(*) FILTER (is_anomaly = 1) AS anomaly_count,
       count(DISTINCT source_ip) AS distinct_sources
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM {{placed_flows}})
GROUP BY ALL
