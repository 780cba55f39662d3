"""Structured Streaming jobs that incrementally update tables as raw files arrive.

Rows can be duplicated or arrive months late and must still be counted exactly once, so the jobs use
no watermarks. They rely on Spark's keyed state, where each batch accesses only its own keys, and
write results incrementally. No job reads back the history that it has stored.
"""
