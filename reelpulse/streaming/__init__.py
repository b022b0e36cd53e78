"""Structured Streaming forms of the feed jobs.

Sources are folders of Parquet files holding ``seq, ts, value`` rows, read in
file order (oldest first) a bounded number of files per micro-batch.  Time is
the arrival time ``ts``.  Windowed jobs keep their counts in checkpointed
state, emit each window once in append mode when the watermark passes its end,
and survive restarts through the checkpoint.
"""
