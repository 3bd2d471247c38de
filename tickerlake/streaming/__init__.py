"""Incremental jobs on Structured Streaming.

Every job reads a folder of arriving files with a declared schema, keeps a
checkpoint so a restart resumes where it stopped, and updates its target
table after each micro-batch.  Targets are rewritten idempotently per
batch, so a batch replayed after a failure leaves the same table.
"""
