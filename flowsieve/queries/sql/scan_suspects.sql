SELECT window_start::DATE AS flow_date,
       row_number() OVER (
           PARTITION BY window_start::DATE
           ORDER BY distinct_ports DESC, distinct_destinations DESC, source_ip, window_start
       )::INTEGER AS day_rank,
       *
FROM (
    SELECT source_ip, window_start,
           count(DISTINCT destination_port) FILTER (isfinite(destination_port)) AS distinct_ports,
           count(DISTINCT destination_ip) AS distinct_destinations, count(*) AS flow_count
    FROM {{placed_flows}}
    GROUP BY ALL
)
QUALIFY day_rank <= 20
