-- The rows of `members`, which the including statement defines, numbered by their host's burst.
SELECT *, sum(opens) OVER (PARTITION BY source_ip ORDER BY flow_time) AS burst_no
FROM (
    SELECT *, coalesce(
        flow_time > lag(flow_time) OVER (PARTITION BY source_ip ORDER BY flow_time)
                    + INTERVAL 300 SECOND,
        true
    )::INTEGER AS opens
    FROM members
)
