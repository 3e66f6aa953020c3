-- The alerts are rebuilt from nothing for every day, and compared with those of the day before.
WITH versions AS (
    SELECT DATE '0001-01-01' AS since, * FROM flows
    UNION ALL
    SELECT arrived_at::DATE AS since, * EXCLUDE (delivery_id, arrived_at) FROM flow_feed
    QUALIFY row_number() OVER (
        PARTITION BY row_id, since ORDER BY arrived_at DESC, delivery_id DESC
    ) = 1
), runs AS (
    SELECT since AS run_date, lead(since) OVER (ORDER BY since) AS next_date
    FROM (SELECT DISTINCT since FROM versions)
), states AS (
    SELECT * FROM runs JOIN versions ON since <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, row_id ORDER BY since DESC) = 1
), points AS (
    WITH flows AS (FROM states) SELECT * FROM {{placed_flows}}
), flags AS (
    SELECT *, (
        min(total) OVER run < max(total) OVER run
        AND total > avg(total) OVER run + 2 * stddev_pop(total) OVER run
    )::INTEGER AS is_heavy_hitter
    FROM (
        SELECT run_date, source_ip_bin, window_start, sum(bytes_sent) AS total
        FROM points GROUP BY ALL
    )
    WINDOW run AS (PARTITION BY run_date)
), alerts AS (
    SELECT run_date, next_date, since, row_id, raw_score, is_heavy_hitter
    FROM {{forest_walks}} JOIN flags USING (run_date, source_ip_bin, window_start)
    WHERE raw_score < (SELECT max(score_offset) FROM {{judged_flows}})
), earlier AS (
    SELECT next_date AS run_date, row_id, raw_score, is_heavy_hitter
    FROM alerts WHERE next_date IS NOT NULL
)
SELECT run_date, row_id,
       CASE WHEN earlier.row_id IS NULL THEN 'raised'
            WHEN alerts.row_id IS NULL THEN 'withdrawn'
            ELSE 'updated' END AS alert_change,
       coalesce(alerts.raw_score, earlier.raw_score) AS raw_score,
       coalesce(alerts.is_heavy_hitter, earlier.is_heavy_hitter) AS is_heavy_hitter
FROM alerts FULL JOIN earlier USING (run_date, row_id)
WHERE run_date > DATE '0001-01-01'
  AND (since = run_date OR alerts.is_heavy_hitter IS DISTINCT FROM earlier.is_heavy_hitter)
