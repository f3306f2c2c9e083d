"""Streaming jobs.

Each job takes a stream from any compatible source and a ``Run``, starts a query and returns a ``Job``.
When restarted with the same root directory, a job resumes without losing or double-counting rows.
"""
