"""Readers for raw tables and data dumps, and storage for job output tables."""
