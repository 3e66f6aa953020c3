-- The max-min formula of isotonic regression, over all ranges of distinct scores.
WITH scores AS (
    SELECT anomaly_score + 0.0 AS score, count(*) AS flow_count,
           count(*) FILTER (is_anomaly = 1) AS anomaly_count
    FROM scored_flows
    WHERE is_anomaly IN (0, 1)
    GROUP BY ALL
), ranges AS (
    SELECT low.score AS low_score, high.*,
           sum(high.anomaly_count) OVER growing / sum(high.flow_count) OVER growing AS rate
    FROM scores AS low JOIN scores AS high ON low.score <= high.score
    WINDOW growing AS (PARTITION BY low.score ORDER BY high.score)
)
SELECT score AS anomaly_score, flow_count, anomaly_count, min(best_rate) AS anomaly_probability
FROM (
    SELECT *, max(rate) OVER (PARTITION BY low_score ORDER BY score DESC) AS best_rate FROM ranges
)
GROUP BY ALL
