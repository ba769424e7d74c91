"""Approximate dashboard metrics from mergeable sketches, whose size does not grow with the data."""
