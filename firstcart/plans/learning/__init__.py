"""Models trained on campaign history. All are deterministic across runs."""
