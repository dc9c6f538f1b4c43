"""Batch entry points that write tables. Each job is safe to interrupt and rerun."""
