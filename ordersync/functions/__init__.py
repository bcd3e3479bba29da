"""Column expressions used by the sync jobs: times and JSON payloads."""
