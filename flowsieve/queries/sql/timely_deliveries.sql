-- Each delivery once, if it came at most ten minutes after its flow began.
SELECT DISTINCT * FROM flow_feed WHERE arrived_at <= flow_time + INTERVAL 600 SECOND
