"""Tests for the mobility_mart package."""
