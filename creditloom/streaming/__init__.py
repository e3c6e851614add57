"""Structured Streaming versions of the batch jobs, for tables that need updates between monthly runs.

Postings, visits and labels can arrive months late and must still be processed, so no job sets a watermark.
For idempotent operations (keeping the latest record, flagging any default, deduplicating), the stored
table is the only state. Running counts and sums use Spark's state store.
"""
