"""Schemas, storage locations and readers for the point-of-sale source tables."""
