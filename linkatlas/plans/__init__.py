"""Batch jobs that read a data folder, apply operators and write tables. Each is safe to rerun after a failure."""
