"""Idempotent batch jobs. Each writes to named subdirectories of a single output directory."""
