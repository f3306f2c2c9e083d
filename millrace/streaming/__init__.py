"""Shared infrastructure for streaming jobs: triggers, window finalization and idempotent sinks."""
