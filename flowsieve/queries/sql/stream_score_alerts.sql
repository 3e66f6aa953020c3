WITH points AS {{valid_deliveries}}
SELECT * FROM (
    SELECT delivery_id, row_id, flow_time, source_ip, destination_ip, packet_size, duration,
           raw_score - (SELECT max(score_offset) FROM {{judged_flows}}) AS anomaly_score
    FROM {{forest_walks}}
)
WHERE anomaly_score < 0
