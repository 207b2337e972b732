"""Structured Streaming forms of the jobs: per-key state kept in the state
store, update-mode aggregations, and ``foreachBatch`` jobs whose writes are
idempotent per batch id so that a replayed micro-batch changes nothing."""
