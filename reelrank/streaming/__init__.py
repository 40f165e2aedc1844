"""Streaming consumers for ratings and requests.

Each consumer stores its tables and checkpoint under one folder and resumes from there on restart.
Watermarks are disabled by default, so late-arriving ratings are never dropped.
"""
