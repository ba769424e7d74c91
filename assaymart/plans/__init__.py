"""End-to-end jobs on a stored mart: refresh, backfill, replay, rebuild, salt rotation and publishing."""
