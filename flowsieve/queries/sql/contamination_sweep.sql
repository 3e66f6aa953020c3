WITH ranked AS (
    SELECT anomaly_score AS low, lead(anomaly_score, 1, anomaly_score) OVER ascending AS high,
           row_number() OVER ascending - 1 AS place, count(*) OVER () - 1 AS last_place
    FROM scored_flows
    WINDOW ascending AS (ORDER BY anomaly_score)
), cutoffs AS (
    SELECT pct AS contamination_pct, low + (high - low) * (pct * last_place % 100 / 100) AS cutoff
    FROM ranked JOIN (SELECT unnest([1, 2, 3, 5, 10, 20]) AS pct) ON place = pct * last_place // 100
), outcomes AS (
    SELECT contamination_pct, cutoff, count(*) FILTER (anomaly_score < cutoff) AS flagged_flows,
           count(*) FILTER (anomaly_score < cutoff AND is_anomaly = 1) AS tp,
           count(*) FILTER (anomaly_score < cutoff AND is_anomaly = 0) AS fp,
           count(*) FILTER (anomaly_score >= cutoff AND is_anomaly = 1) AS fn
    FROM scored_flows, cutoffs
    GROUP BY ALL
)
SELECT * FROM {{detection_scores}}
