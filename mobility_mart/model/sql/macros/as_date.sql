try_strptime(
    regexp_replace(regexp_extract($1, '(?s)^\s*(\d{4}.*?)\s*$', 1), '(?s)(-\d+-\d+)[ T].*', '\1'),
    ['%Y-%m-%d', '%Y-%m', '%Y']
)::DATE
