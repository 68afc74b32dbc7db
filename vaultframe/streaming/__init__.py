"""The bank's change rules and ledgers as Structured Streaming queries.

Every stream reads a table folder with the file source, keeps a checkpoint in
its run folder and writes to exactly-once sinks (the Parquet file sink, or
``foreachBatch`` writes keyed by the micro-batch id, which a replayed batch
overwrites). Running a job again with the same run folder resumes from the
checkpoint without losing or repeating rows.
"""
