"""SQL fragments shared by the reference SQL of several jobs.

The reference SQL states in plain DuckDB SQL what a job returns, over the
catalog tables registered as views under their own names; the tests compare
each Spark job with it.
"""


def parse_time_sql(col: str) -> str:
    """Catalog time text to TIMESTAMP, null when it is not in an accepted form."""
    text = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({text}, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z?') "
        f"THEN TRY_CAST(regexp_replace(replace({text}, 'T', ' '), 'Z$', '') AS TIMESTAMP) END"
    )


def norm_status_sql(col: str) -> str:
    return f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


def safe_name_sql(col: str) -> str:
    return f"regexp_replace({col}, '[^A-Za-z0-9_-]+', '_', 'g')"


def file_name_sql(col: str) -> str:
    return f"regexp_extract({col}, '[^/]*$')"


def strip_leading_sql(col: str) -> str:
    return f"regexp_replace({col}, '^/+', '')"


def container_from_folder_sql(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^p([0-9]+)', 1), '') AS BIGINT)"


# Latest observation of each file: per (folder, name) the file event with the
# greatest mtime, ties broken by the greatest event id.
LATEST_FILES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY folder, name ORDER BY mtime DESC, event_id DESC) AS rn
  FROM file_events
) WHERE rn = 1
"""
