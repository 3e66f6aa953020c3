WITH outcomes AS (
    SELECT DISTINCT anomaly_score + 0.0 AS highest_flagged_score,
           count(*) OVER so_far / count(*) OVER () AS contamination,
           count(*) OVER so_far AS flagged_flows,
           count(*) FILTER (is_anomaly = 1) OVER so_far AS tp,
           count(*) FILTER (is_anomaly = 0) OVER so_far AS fp,
           count(*) FILTER (is_anomaly = 1) OVER () - tp AS fn
    FROM scored_flows
    WINDOW so_far AS (ORDER BY anomaly_score)
)
SELECT * FROM {{detection_scores}} ORDER BY f1_score DESC, highest_flagged_score LIMIT 1
