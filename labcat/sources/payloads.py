"""Files carried inline as base64 text, as small uploads and stored
executables are.

Decoding is one projection of built-in expressions, so it runs in
whole-stage code generation on the executors: bytes, UTF-8 text (null when
the bytes are not valid UTF-8), size and MD5.  A missing payload gives null
content; a payload that is not base64 is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_base64(content: Column) -> Column:
    """Base64 text of binary ``content`` on one line (Spark breaks lines)."""
    return F.regexp_replace(F.base64(content), r"[\r\n]", "")


def decode_payloads(df: DataFrame, payload_col: str = "base64") -> DataFrame:
    """Add ``content`` (bytes), ``text``, ``size``, ``md5`` and ``reason``
    (``missing``, ``invalid_base64``, ``not_utf8`` or null) for the base64
    text in ``payload_col``; line breaks inside the text are allowed."""
    payload = F.col(payload_col)
    content = F.try_to_binary(F.regexp_replace(payload, r"\s+", ""), F.lit("base64"))
    text = F.try_validate_utf8(content.cast("string"))
    reason = (
        F.when(payload.isNull(), F.lit("missing"))
        .when(content.isNull(), F.lit("invalid_base64"))
        .when(text.isNull(), F.lit("not_utf8"))
    )
    return df.select(
        "*",
        content.alias("content"),
        text.alias("text"),
        F.octet_length(content).alias("size"),
        F.md5(content).alias("md5"),
        reason.alias("reason"),
    )


def encode_payloads(df: DataFrame, content_col: str = "content", name: str = "base64") -> DataFrame:
    """Add ``name``: the base64 text of ``content_col``, or null."""
    return df.withColumn(name, encode_base64(F.col(content_col)))
