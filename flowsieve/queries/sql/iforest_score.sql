WITH points AS (
    SELECT row_id,
           CASE WHEN isfinite(bytes_sent + bytes_received) THEN bytes_sent + bytes_received
                ELSE 0 END AS packet_size,
           CASE WHEN isfinite(duration) THEN duration ELSE 0 END AS duration
    FROM flows
)
SELECT row_id, packet_size, duration, mean_path, raw_score FROM {{forest_walks}}
