"""Fleet analytics: station demand, route traffic and bike utilization."""
