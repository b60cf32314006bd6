"""Analysis of daily epidemic reports, with an expected grain of one row per location and day."""
