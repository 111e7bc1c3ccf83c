"""rivulet: word-count, request, key-value, user-table and topic-log jobs on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``rivulet.operators``),
column functions (``rivulet.functions``), readers and writers (``rivulet.sources``),
Structured Streaming jobs with checkpointed state (``rivulet.streaming``) and
ready-made jobs over the standard tables (``rivulet.plans``).
"""

__version__ = "0.1.0"
