"""Input sources: declared schemas and readers that parse raw feeds into typed rows."""
