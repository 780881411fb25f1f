"""Transformations shared by all jobs, from raw sale lines to daily aggregates per attendant."""
