"""Clinical and research reports on patient results."""
