"""Structured Streaming jobs over the feed of file events.

* ``ready``         - run folders that are complete (marker plus recent files)
* ``register_once`` - register each file path exactly once across runs
* ``ingest``        - ingest completed run folders as workunits with their files
* ``ledger``        - per-batch tables committed together, safe under replay
* ``source``        - the event feed as a streaming source; run-to-caught-up
"""
