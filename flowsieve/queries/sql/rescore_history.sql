WITH points AS (SELECT *, bytes_sent + bytes_received AS packet_size FROM scored_flows)
SELECT row_id, anomaly_score AS old_score,
       raw_score - quantile_cont(raw_score, 0.05) OVER () AS new_score,
       CASE WHEN prediction = -1 THEN 'cleared' ELSE 'raised' END AS verdict_change, is_anomaly
FROM {{forest_walks}}
QUALIFY (new_score < 0) <> (prediction = -1)
