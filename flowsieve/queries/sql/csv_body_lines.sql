-- Every line below a header, with its fields and the header's names.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
        lambda field: trim(regexp_replace(field, '^"(.*)"$', '\1'), ' ')
    ) AS fields
    FROM flow_csv_lines
), headers AS (
    SELECT file_name, line_no AS header_no, line_text AS header_text, fields AS names
    FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
)
SELECT *,
       trim(line_text, ' ') = '' AS is_blank,
       list_transform(fields, lambda field: CASE
           WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE))
           THEN try_cast(field AS DOUBLE) END) AS numbers
FROM (
    SELECT headers.*, split.* EXCLUDE (file_name)
    FROM headers LEFT JOIN split ON split.file_name = headers.file_name AND line_no > header_no
)
