"""Deterministic hash bucketing by key."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_bucket(key: Column, salt: str, n_buckets: int) -> Column:
    """Hash the salted key to a deterministic bucket in ``[0, n_buckets)``.

    The bucket is the first eight hex digits of the MD5 of the salt followed by the key as a string,
    modulo ``n_buckets``, so any SQL engine can reproduce it. Different salts give independent
    assignments.
    """
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )
