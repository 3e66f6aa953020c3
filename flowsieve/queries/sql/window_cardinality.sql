SELECT count(*) AS aggregate_rows, count(DISTINCT source_ip_bin) AS distinct_bins,
       count(DISTINCT window_start) AS distinct_windows
FROM {{window_aggregates}}
