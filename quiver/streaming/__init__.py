"""Structured Streaming jobs: request scoring, running AUC and online updates."""
