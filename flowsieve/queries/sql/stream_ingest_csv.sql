SELECT file_name, line_no,
       numbers[list_position(names, 'SourceIP')] AS source_ip,
       numbers[list_position(names, 'DestinationIP')] AS destination_ip,
       numbers[list_position(names, 'SourcePort')] AS source_port,
       numbers[list_position(names, 'DestinationPort')] AS destination_port,
       numbers[list_position(names, 'Protocol')] AS protocol,
       numbers[list_position(names, 'BytesSent')] AS bytes_sent,
       numbers[list_position(names, 'BytesReceived')] AS bytes_received,
       numbers[list_position(names, 'PacketsSent')] AS packets_sent,
       numbers[list_position(names, 'PacketsReceived')] AS packets_received,
       numbers[list_position(names, 'Duration')] AS duration,
       CASE numbers[list_position(names, 'IsAnomaly')] WHEN 0 THEN 0 WHEN 1 THEN 1 END AS is_anomaly
FROM {{csv_body_lines}}
WHERE NOT is_blank
