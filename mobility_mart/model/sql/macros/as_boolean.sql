CASE
    WHEN regexp_full_match($1, '(?i)\s*(true|t|yes|y|1)\s*') THEN true
    WHEN regexp_full_match($1, '(?i)\s*(false|f|no|n|0)\s*') THEN false
END
