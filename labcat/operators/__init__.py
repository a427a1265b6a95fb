"""DataFrame-to-DataFrame operators over catalog tables.

* ``filters``, ``nested``, ``ordering`` - field filters, nested-record cleanup,
  positions, pages and stable sorts
* ``relations``, ``params``, ``workunits``, ``paths`` - joins along references,
  parameter maps, output folders, run-path parsing and classification
* ``datasets`` - cells to tables and back, types, lint, CSV, diffs
* ``files`` - latest observations, integrity, duplicate classification,
  upload decisions, import records, manifest lines
* ``writes``, ``creation`` - keyed writes, outputs, workunit creation,
  workflow steps, write reports
* ``tasks``, ``kits`` - task splitting and per-task code, kit barcodes
"""
