"""Column expressions: totals, seeded hashes, classifications, text search, checksums and format checks."""
