SELECT floor((bytes_sent + bytes_received) * 4) / 4 + 0.0 AS size_from,
       floor(duration * 4) / 4 + 0.0 AS duration_from, count(*) AS flow_count,
       count(*) FILTER (prediction = -1) AS alert_count,
       count(*) FILTER (is_anomaly = 1) AS anomaly_count,
       avg(anomaly_score) AS mean_score, min(anomaly_score) AS min_score
FROM scored_flows
GROUP BY ALL
