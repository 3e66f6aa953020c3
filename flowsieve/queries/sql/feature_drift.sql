WITH baseline AS (
    SELECT feature, reading, row_number() OVER (PARTITION BY feature ORDER BY reading) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM {{placed_flows}} UNPIVOT (reading FOR feature IN (packet_size, duration))
), edges AS (
    SELECT feature, list(reading) AS cuts
    FROM baseline JOIN range(1, 10) AS steps(k) ON place = (k * n + 9) // 10
    GROUP BY feature
), readings AS (
    SELECT feature, NULL::DATE AS flow_date, reading FROM baseline
    UNION ALL
    SELECT feature, flow_time::DATE, reading
    FROM {{valid_deliveries}} UNPIVOT (reading FOR feature IN (packet_size, duration))
), shares AS (
    SELECT feature, flow_date, bucket, count(*) AS flow_count,
           (count(*) FILTER (len(list_filter(cuts, lambda cut: cut < reading)) = bucket) + 0.5)
               / (count(*) + 5) AS share
    FROM readings JOIN edges USING (feature), range(10) AS buckets(bucket)
    GROUP BY feature, flow_date, bucket
)
SELECT feature, p.flow_date, p.flow_count,
       sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares AS p JOIN shares AS q USING (feature, bucket)
WHERE p.flow_date IS NOT NULL AND q.flow_date IS NULL
GROUP BY ALL
