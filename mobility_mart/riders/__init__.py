"""Rider analyses: lifetime metrics, retention, journeys and households."""
