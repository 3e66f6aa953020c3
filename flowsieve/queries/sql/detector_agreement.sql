WITH verdicts AS (
    SELECT protocol, is_anomaly, unnest(['forest', 'heavy_hitter', 'both', 'either']) AS detector,
           unnest([prediction = -1, is_heavy_hitter = 1, prediction = -1 AND is_heavy_hitter = 1,
                   prediction = -1 OR is_heavy_hitter = 1]) AS flagged
    FROM scored_flows
), outcomes AS (
    SELECT detector, protocol, count(*) FILTER (flagged) AS flagged_flows,
           count(*) FILTER (flagged AND is_anomaly = 1) AS tp,
           count(*) FILTER (flagged AND is_anomaly = 0) AS fp,
           count(*) FILTER (NOT flagged AND is_anomaly = 1) AS fn
    FROM verdicts
    GROUP BY ALL
)
SELECT * FROM {{detection_scores}}
