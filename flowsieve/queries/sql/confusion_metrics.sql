WITH outcomes AS (
    SELECT count(*) FILTER (is_anomaly = 0 AND prediction <> -1) AS tn,
           count(*) FILTER (is_anomaly = 0 AND prediction = -1) AS fp,
           count(*) FILTER (is_anomaly = 1 AND prediction <> -1) AS fn,
           count(*) FILTER (is_anomaly = 1 AND prediction = -1) AS tp,
           count(*) - tn - fp - fn - tp AS unlabelled_count
    FROM scored_flows
)
SELECT * FROM {{detection_scores}}
