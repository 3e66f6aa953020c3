SELECT row_id, source_ip, flow_time, count(row_id) OVER nearby AS nearby_flows,
       count(CASE WHEN prediction = -1 THEN 1 END) OVER nearby AS nearby_alerts,
       coalesce(sum(bytes_sent) OVER nearby, 0) AS nearby_bytes_sent,
       max(CASE WHEN prediction = -1 THEN flow_time END) OVER earlier AS previous_alert_at
FROM scored_flows
WINDOW nearby AS (
    PARTITION BY source_ip ORDER BY flow_time
    RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
    EXCLUDE CURRENT ROW
), earlier AS (
    PARTITION BY source_ip ORDER BY flow_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY prediction = -1
