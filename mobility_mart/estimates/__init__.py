"""Approximate aggregations using sketches and samples, trading a known error for less shuffle."""
