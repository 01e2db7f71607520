"""Column expressions: feature validity, seeded hashing, CSV fields and JSON."""
