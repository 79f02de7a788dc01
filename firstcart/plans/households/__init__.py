"""Identity resolution for accounts linked by shared cards."""
