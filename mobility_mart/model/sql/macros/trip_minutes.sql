round((floor(epoch(ended_at)) - floor(epoch(started_at))) / 60)::BIGINT::DOUBLE
