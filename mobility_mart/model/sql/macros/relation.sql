CASE WHEN $1 THEN 'Member' ELSE 'Casual' END
