"""Batch jobs that read input paths and write output paths, run by a scheduler or the CLI."""
