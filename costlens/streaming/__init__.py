"""Structured Streaming jobs over snapshot loads and reviewer submissions."""
