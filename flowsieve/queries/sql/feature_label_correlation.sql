WITH labelled AS (
    SELECT is_anomaly,
           COLUMNS(* EXCLUDE (row_id, flow_time, is_anomaly, window_anomaly_count, anchor))::DOUBLE
    FROM (SELECT 1 AS anchor) LEFT JOIN {{build_processed_traffic}} ON is_anomaly IN (0, 1)
), readings AS (
    SELECT feature, is_anomaly, CASE WHEN isfinite(reading) THEN reading END AS finite
    FROM labelled UNPIVOT INCLUDE NULLS (reading FOR feature IN (COLUMNS(* EXCLUDE (is_anomaly))))
)
SELECT feature, count(finite) AS row_count,
       avg(finite) FILTER (is_anomaly = 0) AS mean_normal,
       avg(finite) FILTER (is_anomaly = 1) AS mean_anomalous,
       CASE WHEN min(finite) < max(finite) AND mean_normal + mean_anomalous IS NOT NULL
            THEN corr(finite, is_anomaly) END AS correlation
FROM readings
GROUP BY feature
