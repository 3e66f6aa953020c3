SELECT row_id, raw_score, size_bits, duration_bits,
       CASE WHEN duration_bits > size_bits THEN 'duration' ELSE 'packet_size' END AS main_feature
FROM {{judged_flows}}
WHERE raw_score < score_offset
