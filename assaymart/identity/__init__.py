"""Patient identity resolution: identity review, duplicate linkage and re-identification risk."""
