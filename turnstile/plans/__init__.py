"""End-to-end queries and write jobs over a folder of stored tables."""
