($1)::DATE BETWEEN DATE '2013-02-01' AND DATE '2022-02-01'
