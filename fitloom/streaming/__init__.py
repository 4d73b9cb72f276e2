"""Structured Streaming jobs. Each resumes from its checkpoint and processes all available files."""
