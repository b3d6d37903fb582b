"""Reading stored tables and extracts, and writing results."""
