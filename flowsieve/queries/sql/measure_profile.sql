WITH names AS (
    SELECT column_name AS measure_name FROM (DESCRIBE flows) WHERE column_type = 'DOUBLE'
), measured AS (
    SELECT row_id, measure_name, reading, CASE WHEN isfinite(reading) THEN reading END AS finite
    FROM flows UNPIVOT INCLUDE NULLS (
        reading FOR measure_name IN (COLUMNS(* EXCLUDE (row_id, flow_time, is_anomaly)))
    )
)
SELECT measure_name, count(row_id) - count(reading) AS null_count,
       count(reading) - count(finite) AS non_finite_count, count(finite) AS finite_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_pop(finite) AS stddev_value, median(finite) AS median_value
FROM names LEFT JOIN measured USING (measure_name)
GROUP BY measure_name
