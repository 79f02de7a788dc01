"""Individual stages of the daily run, applied to full tables for debugging recipient lists."""
