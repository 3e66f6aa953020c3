SELECT *,
       CASE WHEN flow_time < DATE '2024-01-05' THEN 'archive' ELSE 'live' END AS stored_in,
       CASE WHEN flow_time < DATE '2024-01-03' THEN DATE '2024-01-03'
            WHEN flow_time < DATE '2024-01-05' THEN DATE '2024-01-05' END AS archived_for
FROM flows
