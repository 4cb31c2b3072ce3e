"""Table maintenance operations and maintenance planning based on storage listings."""
