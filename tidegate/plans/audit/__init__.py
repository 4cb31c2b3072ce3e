"""Reports on payloads, offsets, watermarks and volume."""
