-- The valid flows with their packet size and their cell.
SELECT *,
       bytes_sent + bytes_received AS packet_size,
       round(source_ip, 1) + 0.0 AS source_ip_bin,
       time_bucket(INTERVAL 5 MINUTE, flow_time) AS window_start
FROM {{clean_flows}}
