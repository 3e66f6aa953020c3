SELECT count(*) AS cell_count, max(mean_bytes) AS mean_bytes, max(stddev_bytes) AS stddev_bytes,
       max(mean_bytes + 2 * stddev_bytes) AS threshold,
       count(*) FILTER (is_heavy_hitter = 1) AS heavy_count,
       coalesce(100 * avg(is_heavy_hitter), 0) AS heavy_percentage
FROM {{flagged_cells}}
