"""Millrace: access-log, short-post and online-learning analytics on PySpark.

The package is layered; each layer depends only on those listed before it.

``session``    Session defaults and shared scratch space; ``files`` provides file system helpers.
``functions``  Column expressions: log parsing, tokenization, vectors, window arithmetic.
``sources``    Readers for stored tables, directories, sockets, message brokers and custom sources.
``operators``  DataFrame transformations: windows, rankings, alarms, sessions, audits.
``learning``   K-means and linear regression, trained from distributed aggregates.
``streaming``  Stream execution: triggers, window finalization, idempotent tables and archives.
``jobs``       Restartable streaming jobs, each a function that takes a stream and a ``Run``.
``plans``      Built-in reports over a directory of stored tables.
``llm``        Optional text corpus preprocessing for training. No other layer depends on it.
"""

from millrace.functions.time import Windows
from millrace.session import build_session
from millrace.streaming.run import Job, Run

__all__ = ["Job", "Run", "Windows", "build_session"]
__version__ = "0.1.0"
