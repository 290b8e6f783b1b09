"""Structured Streaming jobs: land raw feeds exactly once and keep marts and alerts current.

Marts are kept current without stream state: each micro-batch is landed under its
batch id (an idempotent partition overwrite, so a replayed batch rewrites the same
files), then the mart rows of the keys the batch touched are recomputed from all landed
rows of those keys and upserted. Exact distinct counts and late rows therefore need no
state store, and a restart resumes from the checkpointed offsets with no loss and no
double count.
"""
