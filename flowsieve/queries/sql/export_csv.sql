SELECT * REPLACE (
    date_trunc('second', flow_time) AS flow_time,
    nullif(source_port, 'nan'::DOUBLE) AS source_port,
    nullif(destination_port, 'nan'::DOUBLE) AS destination_port
)
FROM {{clean_flows}}
