"""Durable storage on the cluster file system: scratch space and tables with atomic commits."""
