WITH RECURSIVE links AS (
    SELECT source_ip, destination_ip,
           count(*) / sum(count(*)) OVER (PARTITION BY source_ip) AS share
    FROM scored_flows
    GROUP BY source_ip, destination_ip
), hosts AS (
    SELECT host_ip, count(*) FILTER (prediction = -1) AS alert_count,
           count(prediction) = 0 AS is_silent,
           coalesce(
               alert_count / nullif(sum(alert_count) OVER (), 0), 1 / count(*) OVER ()
           ) AS prior
    FROM (
        SELECT source_ip AS host_ip, prediction FROM scored_flows
        UNION ALL
        SELECT destination_ip, NULL FROM scored_flows
    )
    GROUP BY host_ip
), risks AS (
    SELECT *, prior AS risk, 0 AS step FROM hosts
    UNION ALL
    SELECT host_ip, alert_count, is_silent, prior,
           0.15 * prior + 0.85 * (
               coalesce(received, 0) + prior * sum(risk * is_silent::INTEGER) OVER ()
           ),
           step + 1
    FROM risks LEFT JOIN (
        SELECT destination_ip AS host_ip, sum(risk * share) AS received
        FROM risks JOIN links ON source_ip = risks.host_ip
        GROUP BY destination_ip
    ) USING (host_ip)
    WHERE step < 20
)
SELECT host_ip, alert_count, risk FROM risks WHERE step = 20
