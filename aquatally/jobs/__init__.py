"""Batch jobs that read files, write tables and are safe to rerun after an interruption."""
