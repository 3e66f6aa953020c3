WITH known AS (
    SELECT DISTINCT source_ip, destination_ip FROM {{clean_flows}}
), fresh AS (
    SELECT source_ip, count(DISTINCT destination_ip) AS new_destinations,
           min(flow_time) AS first_new_at
    FROM {{stream_upsert_flows}} ANTI JOIN known USING (source_ip, destination_ip)
    WHERE {{is_valid}}
    GROUP BY source_ip
), sources AS (
    SELECT source_ip, new_destinations, coalesce(hosts, 0) AS known_destinations, first_new_at
    FROM fresh FULL JOIN (SELECT source_ip, count(*) AS hosts FROM known GROUP BY ALL) USING (source_ip)
)
SELECT *,
       (known_destinations + 1) * sum(new_destinations) OVER () / sum(known_destinations + 1) OVER ()
           AS expected_new,
       2 * (sqrt(new_destinations) - sqrt(expected_new)) AS surprise, surprise >= 5 AS is_unusual
FROM sources
QUALIFY new_destinations > 0
