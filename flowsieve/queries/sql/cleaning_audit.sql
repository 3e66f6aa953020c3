SELECT count(*) AS rows_before,
       count(*) FILTER (NOT {{is_complete}}) AS rows_with_missing,
       count(*) FILTER (isfinite(protocol) AND abs(protocol) > 3) AS protocol_outliers,
       count(*) FILTER (NOT {{is_valid}}) AS rows_removed,
       count(*) FILTER ({{is_valid}}) AS rows_left
FROM flows
