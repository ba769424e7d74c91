"""Data quality checks for records that the loads silently drop, miss or accept without validation."""
