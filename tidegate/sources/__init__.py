"""Message sources: topics, sharded streams, text archives and an event generator."""
