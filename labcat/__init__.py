"""labcat: research-data catalog jobs on Apache Spark.

The catalog tracks projects and orders (containers), samples, runs of
applications (workunits) with their parameters, files on storages
(resources), user datasets stored cell by cell, and a feed of file events
from instrument folders.  Every job is a DataFrame plan over those tables:

* ``labcat.functions`` - column expressions (timestamps, paths, links, names)
* ``labcat.operators`` - DataFrame-to-DataFrame operators (filters, joins,
  reshapes, diffs, keyed writes, task splitting)
* ``labcat.sources``   - readers and writers (catalog tables, CSV, JSON lines,
  file listings, archives)
* ``labcat.streaming`` - Structured Streaming jobs over file events
* ``labcat.plans``     - named jobs that read a catalog folder and return a
  result DataFrame
"""

import sys

from pyspark import cloudpickle

from labcat.catalog import Catalog
from labcat.session import build_session, scratch_path

# Functions of this package that run on Python workers (the pandas-backed
# operators) are shipped by value, so workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Catalog", "build_session", "scratch_path"]
