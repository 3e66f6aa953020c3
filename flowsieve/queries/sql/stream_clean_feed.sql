SELECT DISTINCT delivery_id, row_id, flow_time,
       CASE WHEN NOT {{is_complete}} THEN 'missing_value'
            WHEN abs(protocol) > 3 THEN 'protocol_outlier'
            ELSE 'clean' END AS outcome
FROM flow_feed
