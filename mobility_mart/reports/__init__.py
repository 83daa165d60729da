"""The standard ride-time and spend reports, and SQL access to the star schema."""
