-- The rows of `points`, which the including statement defines, walked down the saved forest.
WITH RECURSIVE nodes AS (
    SELECT *, CASE WHEN n_samples <= 1 THEN 0 WHEN n_samples = 2 THEN 1
                   ELSE 2 * (ln(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
              END AS further
    FROM stored_forest
), walk AS (
    SELECT packet_size, duration, nodes.*, 0 AS steps,
           0::DOUBLE AS size_bits, 0::DOUBLE AS duration_bits
    FROM (SELECT DISTINCT packet_size, duration FROM points) JOIN nodes ON node_no = 1
    UNION ALL
    SELECT packet_size, duration, child.*, steps + 1,
           size_bits + (walk.feature = 'packet_size')::INTEGER
               * log2(greatest(walk.n_samples, 1) / greatest(child.n_samples, 1)),
           duration_bits + (walk.feature = 'duration')::INTEGER
               * log2(greatest(walk.n_samples, 1) / greatest(child.n_samples, 1))
    FROM walk JOIN nodes AS child
      ON child.tree_id = walk.tree_id
     AND child.node_no = 2 * walk.node_no + (
         CASE walk.feature WHEN 'packet_size' THEN packet_size WHEN 'duration' THEN duration END
         > walk.threshold
     )::INTEGER
), ends AS (
    SELECT packet_size, duration, tree_id, arg_max(steps + further, steps) AS path,
           arg_max(size_bits, steps) AS size_bits, arg_max(duration_bits, steps) AS duration_bits
    FROM walk
    GROUP BY ALL
), means AS (
    SELECT packet_size, duration, list_sum(list(path ORDER BY tree_id)) / count(*) AS mean_path,
           avg(size_bits) AS size_bits, avg(duration_bits) AS duration_bits
    FROM ends
    GROUP BY ALL
)
SELECT *, -pow(2, -coalesce(
    mean_path / nullif((SELECT max(further) FROM nodes WHERE node_no = 1), 0), 1
)) AS raw_score
FROM points JOIN means USING (packet_size, duration)
