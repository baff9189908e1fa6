"""Column-to-column expressions shared by batch and streaming jobs."""
