"""Maintenance jobs for the stored tables: buyers, the trial directory and the registry."""
