"""Streaming consumers for the input feeds."""
