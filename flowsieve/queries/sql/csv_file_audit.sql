WITH lines AS (
    SELECT *, ['SourceIP', 'DestinationIP', 'SourcePort', 'DestinationPort', 'Protocol',
               'BytesSent', 'BytesReceived', 'PacketsSent', 'PacketsReceived', 'Duration',
               'IsAnomaly'] AS expected
    FROM {{csv_body_lines}}
)
SELECT file_name,
       coalesce(array_to_string(
           list_filter(expected, lambda name: NOT list_contains(names, name)), ','
       ), '') AS missing_columns,
       names = expected AS standard_header,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank) AS data_lines,
       count(*) FILTER (NOT is_blank AND len(fields) < len(names)) AS short_lines,
       count(*) FILTER (NOT is_blank AND len(fields) > len(names)) AS long_lines,
       count(*) FILTER (NOT is_blank AND line_text = header_text) AS repeated_headers
FROM lines
GROUP BY file_name, names, expected
