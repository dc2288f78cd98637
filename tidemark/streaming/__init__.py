"""Structured Streaming jobs: notices, landed rows and the load log as they arrive.

Every stream keeps its progress in a checkpoint folder, so a restart resumes where it
stopped. Sinks are written per micro-batch into a `batch_id=<n>` partition at most once
(see `tidemark.sources.sinks.write_partition`), so a batch replayed after a failure adds
nothing twice. Nothing is dropped for lateness: no watermark bounds the state.
"""
