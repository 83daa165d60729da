round_even(($1)::DOUBLE * 100, 0)::BIGINT / 100
