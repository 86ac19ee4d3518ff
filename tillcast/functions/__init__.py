"""Column expressions shared by all jobs: date arithmetic, numeric validation and JSON."""
