"""Batch jobs that chain operators, persist their outputs and are safe to rerun after an interruption."""
