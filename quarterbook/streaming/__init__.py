"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Filings arrive months after their quarter, so the jobs use no watermarks and never drop late data. Each job
resumes from the checkpoint in its output folder, and a replayed micro-batch overwrites its previous attempt.
"""
