WITH flows AS (FROM gateway_flows), gaps AS (
    SELECT *, (epoch_us(flow_time) - lag(epoch_us(flow_time)) OVER same_pair) / 1e6 AS pause,
           floor(ln(pause) / ln(1.05)) AS bin
    FROM (SELECT DISTINCT source_ip, destination_ip, flow_time FROM {{clean_flows}})
    WINDOW same_pair AS (PARTITION BY source_ip, destination_ip ORDER BY flow_time)
), ranges AS (
    SELECT source_ip, destination_ip, bin, avg(pause) OVER in_range AS period_seconds,
           count(*) OVER (PARTITION BY source_ip, destination_ip) AS pauses,
           count(*) OVER in_range / pauses AS share
    FROM gaps
    WHERE pause IS NOT NULL
    WINDOW in_range AS (
        PARTITION BY source_ip, destination_ip ORDER BY bin RANGE BETWEEN CURRENT ROW AND 7 FOLLOWING
    )
)
SELECT source_ip, destination_ip, pauses + 1 AS contacts, period_seconds, share AS regular_share,
       pauses * CASE WHEN share <= 0.2 THEN 0 WHEN share = 1 THEN ln(5)
                     ELSE share * ln(share / 0.2) + (1 - share) * ln((1 - share) / 0.8) END AS evidence,
       evidence >= 12 AND share >= 0.4 AND period_seconds >= 5 AS is_beacon
FROM ranges
WHERE contacts >= 5
QUALIFY row_number() OVER (PARTITION BY source_ip, destination_ip ORDER BY share DESC, bin DESC) = 1
