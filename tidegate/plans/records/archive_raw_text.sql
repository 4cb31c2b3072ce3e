SELECT payload AS line FROM archive_lines
