"""Structured Streaming jobs: hourly zone orders and daily unit sales kept current."""
