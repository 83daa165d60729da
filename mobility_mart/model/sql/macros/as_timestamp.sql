CASE
    WHEN regexp_full_match($1, '\s*\d{4}(-\d\d?){0,2}\s*')
        THEN try_strptime(regexp_extract($1, '\S+'), ['%Y-%m-%d', '%Y-%m', '%Y'])
    WHEN NOT regexp_matches($1, '^\s*\d{4}-\d\d?-\d\d?[ T]([01]?\d|2[0-3]):') THEN NULL
    WHEN regexp_matches($1, '(Z|[+-]\d\d:\d\d)\s*$')
        THEN make_timestamp(epoch_us(TRY_CAST($1 AS TIMESTAMPTZ)))
    ELSE TRY_CAST($1 AS TIMESTAMP)
END
