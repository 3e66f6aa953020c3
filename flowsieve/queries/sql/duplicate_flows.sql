SELECT row_id, min(row_id) OVER copies AS original_row_id, count(*) OVER copies AS copy_count
FROM flows
WINDOW copies AS (
    PARTITION BY flow_time, source_ip, destination_ip, source_port, destination_port, protocol,
                 bytes_sent, bytes_received, packets_sent, packets_received, duration, is_anomaly
)
QUALIFY row_id > original_row_id
