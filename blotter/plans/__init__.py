"""Jobs that modify a stored warehouse: build, merge, refresh, migrate and publish."""
