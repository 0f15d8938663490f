"""Column expressions shared by batch and streaming jobs. All are built-in Spark functions."""
