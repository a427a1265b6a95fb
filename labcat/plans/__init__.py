"""Named catalog jobs.

Each job takes a ``SparkSession`` and the folder holding the catalog tables,
and returns a lazy result DataFrame; jobs that must also write (a next table,
files, a quarantine) do so under the shared checkpoint folder and return what
they wrote.  Keyword arguments carry the job's parameters.
"""
