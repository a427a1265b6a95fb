"""Readers and writers that touch files.

* ``tables``         - exported records (JSON lines, XML, TSV) and user tables
  (CSV, TSV, Parquet) with exact text round trips
* ``files``          - recursive listings with block checksums; staging copies
* ``folders``        - tables of many small files, one folder per key
* ``archives``       - members of zip archives held as rows or on storage
* ``payloads``       - base64 file payloads decoded and encoded
* ``search_results`` - search-result text files parsed into catalog records
"""
