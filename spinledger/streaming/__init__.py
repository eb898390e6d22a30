"""Streaming jobs that update tables as files and raw rows arrive.

Corrections can arrive months late and must still be applied, so no job uses a watermark. Each job has its own
checkpoint directory and resumes after any interruption without data loss or duplicates.
"""
