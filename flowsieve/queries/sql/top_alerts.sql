SELECT row_number() OVER (ORDER BY anomaly_score, row_id)::INTEGER AS alert_rank,
       row_id, flow_time, source_ip, packet_size, duration, anomaly_score,
       coalesce(is_anomaly = 1, false) AS confirmed
FROM {{write_alerts}}
QUALIFY alert_rank <= 20
