"""Loading, validating and comparing offer plans."""
