"""Structured Streaming jobs that incrementally update stored tables.

The jobs never drop late data, so none sets a watermark. Each stores its checkpoint alongside its
tables and resumes from it when restarted with the same folder.
"""
