"""Structured Streaming versions of the landing, conform, pricing and enrichment jobs.

Each job is a streaming query with its own checkpoint folder: the progress log
and the operator state live there, so a stopped query resumes where it stopped,
without losing or repeating input. Jobs run with ``availableNow`` by default,
which processes everything that has arrived and stops; pass a processing-time
trigger to keep them running.
"""

__all__ = [
]
