"""Column expressions for JSON fields, event time, partition values, paths and folder names."""
