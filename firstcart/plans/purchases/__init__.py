"""Attributing purchases to customers and detecting cards that make attribution ambiguous."""
