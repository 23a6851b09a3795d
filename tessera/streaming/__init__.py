"""Structured Streaming jobs that keep layer tables and marts current as rows arrive.

Each micro-batch is first landed idempotently (partitioned by key bucket and batch
id, with dynamic partition overwrite, so a replayed batch rewrites the same files),
then only the outputs it can affect are rebuilt from the landed rows. The stream's
checkpoint records which input files were consumed, so a restart resumes without loss
and a replay never double-counts.
"""
