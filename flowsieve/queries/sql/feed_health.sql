WITH deliveries AS (
    SELECT *, count(*) AS copies, (epoch_us(arrived_at) - epoch_us(flow_time)) / 1e6 AS delay
    FROM flow_feed
    GROUP BY ALL
)
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS deliveries,
       sum(copies - 1)::BIGINT AS resends,
       count(*) - count(*) FILTER ({{is_valid}}) AS invalid_deliveries,
       count(*) FILTER (delay < 0) AS early_deliveries,
       count(*) FILTER (delay > 600) AS late_deliveries,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM deliveries
GROUP BY ALL
