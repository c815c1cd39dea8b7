"""Execution planning: task sizing, range partitioning, skew handling and materialization of intermediate tables."""
