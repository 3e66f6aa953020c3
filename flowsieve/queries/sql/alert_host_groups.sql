WITH RECURSIVE links AS (
    SELECT source_ip AS host, destination_ip AS other FROM {{write_alerts}}
    UNION
    SELECT destination_ip, source_ip FROM {{write_alerts}}
), smallest(host_ip, group_ip) USING KEY (host_ip) AS (
    SELECT DISTINCT host, host FROM links
    UNION ALL
    SELECT other, min(changed.group_ip)
    FROM smallest AS changed
    JOIN links ON host = changed.host_ip
    JOIN recurring.smallest AS known ON known.host_ip = other
    WHERE changed.group_ip < known.group_ip
    GROUP BY other
), raised AS (
    SELECT source_ip AS host_ip, count(*) AS alerts FROM {{write_alerts}} GROUP BY ALL
)
SELECT host_ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_hosts,
       (sum(alerts) OVER (PARTITION BY group_ip))::BIGINT AS group_alerts
FROM smallest LEFT JOIN raised USING (host_ip)
