TRY_CAST(regexp_extract($1, '^\s*([+-]?[\d.]+([eE][+-]?\d+)?)\s*$', 1) AS FLOAT)
