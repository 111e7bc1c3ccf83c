"""DataFrame operators. Each takes and returns DataFrames and works on a batch
table; operators without a global order also work on a stream."""
