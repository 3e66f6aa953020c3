SELECT is_anomaly, count(*) AS flow_count, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM flows
GROUP BY is_anomaly
