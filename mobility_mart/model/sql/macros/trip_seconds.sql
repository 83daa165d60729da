(floor(epoch(ended_at)) - floor(epoch(started_at)))::BIGINT
