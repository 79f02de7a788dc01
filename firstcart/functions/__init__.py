"""Column expressions for dates, audiences, the step schedule and worksheet cells."""
