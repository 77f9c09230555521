"""Landing zone readers, payload parsers and table storage."""
