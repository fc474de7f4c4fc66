"""Structured Streaming jobs for the subject update and external score feeds.

Each call processes all available files, then stops and returns the stored result. Rerunning with
the same ``output_dir``, including after a crash, resumes from the checkpoint with exactly-once
semantics. Micro-batches are idempotent: each reads only the state written by earlier batches and
writes under its own batch ID.

Records are accepted however late they arrive and duplicates can arrive months later, so no
watermark could safely evict state. State is therefore kept in Parquet tables rather than a state
store, which would be fully loaded on every call and would shuffle all duplicates of a record to
one task.

State is compacted into a few directories sorted by key, and each batch reads only the key ranges
it affects. Reports are versioned, so readers always see a complete snapshot.
"""
