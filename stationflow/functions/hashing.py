"""Deterministic row assignment by hashing a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column, seed: int | str, buckets: int) -> Column:
    """Bucket in [0, buckets) from the MD5 of '<seed>:<key>'.

    The first eight hex digits of the lower-case MD5 digest of the UTF-8 text,
    read as an unsigned number, modulo ``buckets``. A row keeps its bucket when
    other rows change, and any engine with MD5 computes the same bucket.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
