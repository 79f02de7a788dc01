"""Monitoring for the input tables, the registry and the daily recipient lists."""
