"""Operational laboratory reports: turnaround time, backlog and analyser performance."""
