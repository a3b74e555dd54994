"""Structured Streaming jobs over arriving transactions and landed feed files.

Every job reads a file stream, keeps its progress and state in a checkpoint folder and writes
tables under a shared folder, so a stopped job resumes where it left off. Two patterns are used:

* Spark's own state (watermarked windows, grouped aggregates) where the result is an aggregate;
* a curated event table plus recomputation of just the keys a micro-batch touches, where late
  or re-sent rows can change earlier results (sessions, repeat alerts, reversal pairs, rolling
  spend). Each micro-batch writes under its own batch id, so replaying it never duplicates.
"""
