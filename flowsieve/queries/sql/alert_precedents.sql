WITH pairs AS (
    SELECT alert.row_id, known.row_id AS precedent_row_id, known.is_anomaly AS precedent_label,
           alert.bytes_sent - known.bytes_sent AS sent_gap,
           alert.bytes_received - known.bytes_received AS received_gap,
           alert.duration - known.duration AS duration_gap,
           sqrt(sent_gap * sent_gap + received_gap * received_gap + duration_gap * duration_gap)
               AS distance
    FROM flows AS alert, scored_flows AS known
    WHERE alert.row_id IN (SELECT row_id FROM {{iforest_predict}} WHERE prediction = -1)
      AND known.is_anomaly IN (0, 1)
)
SELECT row_id,
       row_number() OVER (PARTITION BY row_id ORDER BY distance, precedent_row_id)::INT
           AS precedent_rank,
       precedent_row_id, precedent_label, distance
FROM pairs
QUALIFY precedent_rank <= 5
