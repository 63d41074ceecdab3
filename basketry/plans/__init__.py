"""End-to-end jobs: each reads a folder of tables and returns a DataFrame; most carry a DuckDB statement of their result."""
