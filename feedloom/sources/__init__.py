"""Source readers. Each input has the same columns whether it is read from a table, text files or a stream."""
