"""Incremental versions of the queries over files arriving in a folder.

Structured Streaming keeps the mergeable per-key statistics (rows, scores,
score sum) in its state store and emits the keys each micro-batch changed.
A ``foreachBatch`` sink writes those rows to a keyed changelog table, one
folder per batch id, overwritten on replay, so a restart from the checkpoint
neither loses nor double-counts a row.  The current result is a batch view
over the changelog (latest row per key) fed to the same ranking code as the
batch queries.
"""
