SELECT row_id, flow_time, source_ip, destination_ip, bytes_sent + bytes_received AS packet_size,
       duration, bytes_sent, bytes_received, protocol, is_anomaly, is_heavy_hitter, anomaly_score,
       prediction
FROM scored_flows
WHERE prediction = -1
