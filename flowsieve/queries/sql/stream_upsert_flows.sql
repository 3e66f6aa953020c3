SELECT * EXCLUDE (delivery_id, arrived_at), delivery_id, arrived_at
FROM flow_feed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at DESC, delivery_id DESC) = 1
