"""Batch jobs that validate their input and output and are safe to rerun after an interruption."""
