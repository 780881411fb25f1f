"""Scratch space and output tables on the cluster's shared file system."""
