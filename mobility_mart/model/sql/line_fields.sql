-- Each line of extract_lines with its list of unquoted fields.
SELECT *,
       [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '\"', '"')
                    ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
       ] AS fields,
       CASE file_name WHEN 'riders.csv' THEN 8 WHEN 'payments.csv' THEN 4
                      WHEN 'stations.csv' THEN 4 WHEN 'trips.csv' THEN 7 END AS width,
       trim(line_text, ' ') = '' AS is_blank
FROM extract_lines
