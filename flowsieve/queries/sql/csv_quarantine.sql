SELECT file_name, line_no,
       CASE WHEN line_text = header_text THEN 'repeated_header'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN list_count(numbers) < len(list_filter(
                fields, lambda field: lower(field) NOT IN ('', 'nan', 'na', 'n/a', 'null')
            )) THEN 'bad_number'
       END AS reason,
       line_text
FROM {{csv_body_lines}}
WHERE NOT is_blank AND reason IS NOT NULL
