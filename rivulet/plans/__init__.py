"""Ready-made jobs over the standard tables of one data folder.

Each job is a function ``(spark, folder) -> DataFrame``. Jobs with side
outputs (reports, rejects, published tables, commits) write them under a new
folder below the session's checkpoint root and return the result table.
Where a job's result can be stated in SQL, the module holds that SQL as a
constant next to the job, used as an independent check in the tests.
"""
