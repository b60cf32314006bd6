"""Models trained on the daily panel data and the sale records."""
