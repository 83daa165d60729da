"""Ridership by segment, time and duration. Each trip is counted once, regardless of its rider."""
