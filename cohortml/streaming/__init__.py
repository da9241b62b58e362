"""Structured Streaming versions of the ingest, cohort and term-count jobs.

Every job reads its raw table as a file stream, keeps its progress and state
in a checkpoint folder, and writes idempotently, so a stopped job restarted on
the same checkpoint neither loses nor double-counts a row. Stateful results
(cohort, per-patient note counts, term counts) are tables of changes: each
micro-batch appends the keys it changed, and batches can be folded into one. The
aggregates are monotone per key -- latest stay, counts that only grow -- so the
current table is the per-key maximum, whatever the batch boundaries.
"""
