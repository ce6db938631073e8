"""Column expressions shared by the jobs: rounding, text rules, geometry, hashing."""
