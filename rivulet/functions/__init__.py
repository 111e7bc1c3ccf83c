"""Column functions: the word split rule, the blocklist, count text parsing,
epoch-millisecond dates and reply suffixes. All are built-in Spark
expressions, so they run inside whole-stage code generation."""
