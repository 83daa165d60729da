"""Graph analytics with stations as nodes and trip routes as edges."""
