"""Models trained on the laboratory's own data."""
