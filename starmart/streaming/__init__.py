"""Staging files as they land with Structured Streaming, and the tables the stream
keeps current."""
