"""Batch jobs that read from storage, apply operators and write the results. They can be rerun after any interruption."""
