SELECT window_start::DATE AS flow_date,
       row_number() OVER (
           PARTITION BY window_start::DATE
           ORDER BY distinct_sources DESC, flow_count DESC, destination_ip, window_start
       )::INTEGER AS day_rank,
       *
FROM (
    SELECT destination_ip, window_start, count(DISTINCT source_ip) AS distinct_sources,
           count(*) AS flow_count
    FROM {{placed_flows}}
    GROUP BY ALL
)
QUALIFY day_rank <= 20
