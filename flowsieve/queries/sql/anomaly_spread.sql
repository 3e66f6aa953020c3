WITH RECURSIVE contacts AS MATERIALIZED {{clean_flows}},
exposed(host_ip, exposed_at) USING KEY (host_ip) AS (
    SELECT source_ip, min(flow_time) FROM contacts WHERE is_anomaly = 1 GROUP BY source_ip
    UNION ALL
    SELECT destination_ip, min(flow_time)
    FROM exposed AS changed
    JOIN contacts ON source_ip = changed.host_ip AND flow_time >= changed.exposed_at
    LEFT JOIN recurring.exposed AS known ON known.host_ip = destination_ip
    WHERE known.exposed_at IS NULL OR flow_time < known.exposed_at
    GROUP BY destination_ip
)
SELECT *, host_ip IN (SELECT source_ip FROM contacts WHERE is_anomaly = 1) AS is_origin
FROM exposed
