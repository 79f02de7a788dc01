"""Reports that compare sent messages with the schedule and with orders."""
