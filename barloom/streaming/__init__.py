"""Structured Streaming jobs. Each resumes from its checkpoint and matches its batch job's output."""
