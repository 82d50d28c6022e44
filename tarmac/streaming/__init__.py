"""Structured Streaming versions of the cleaning, rate, weather and scoring jobs."""
