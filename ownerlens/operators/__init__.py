"""DataFrame -> DataFrame operators of the scoring and screening."""
