"""Reading raw feeds and writing, reading and listing published tables."""
