"""Structured Streaming jobs.

What a rule remembers per key is kept in Spark's state store.  Work that needs
whole tables runs in ``foreachBatch`` with the batch operators of this package and
writes its outputs under the batch id.  A batch that is replayed after a failure
rewrites its own outputs, so a restart neither loses nor doubles results.
"""
