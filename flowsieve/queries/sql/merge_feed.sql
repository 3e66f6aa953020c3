SELECT *, 'kept' AS merge_action FROM flows ANTI JOIN flow_feed USING (row_id)
UNION ALL
SELECT * EXCLUDE (delivery_id, arrived_at),
       CASE WHEN row_id IN (SELECT row_id FROM flows) THEN 'updated' ELSE 'inserted' END
FROM {{stream_upsert_flows}}
