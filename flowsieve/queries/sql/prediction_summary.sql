SELECT count(*) FILTER (prediction <> -1) AS normal_count,
       count(*) FILTER (prediction = -1) AS anomalous_count,
       coalesce(100 * avg((prediction = -1)::INTEGER), 0) AS anomalous_percentage
FROM scored_flows
