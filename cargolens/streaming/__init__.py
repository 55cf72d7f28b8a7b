"""Structured Streaming jobs that apply change feeds per micro-batch."""
