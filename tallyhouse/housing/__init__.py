"""Cleaning, validation and analysis of property sale records ingested as raw text."""
