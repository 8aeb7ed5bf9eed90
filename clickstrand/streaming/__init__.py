"""Structured Streaming versions of the jobs.

Sources are folders that collectors land files into (or a Kafka topic);
progress and operator state live in checkpoints below the shared folder, and
every sink writes one idempotent partition per micro-batch, so a restarted or
retried batch replaces its own output instead of adding a second copy.
"""
