SELECT row_id, raw_score, score_offset, raw_score - score_offset AS anomaly_score,
       CASE WHEN raw_score < score_offset THEN -1 ELSE 1 END AS prediction
FROM {{judged_flows}}
