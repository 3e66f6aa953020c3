SELECT row_id, TIMESTAMP '2024-01-01' + to_seconds(row_id - 1) AS flow_time,
       * EXCLUDE (row_id, file_name, line_no)
FROM (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS row_id FROM {{stream_ingest_csv}}
)
