"""Deterministic, content-based digests and UUIDs that are stable across retries and reruns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGEST_LENGTH = 64
_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
_UUID_COLUMNS = ("unique_id", "date_uuid", "record_id", "row_id")


def compact_key(text: Column) -> Column:
    """Return a join key of at most 64 bytes that preserves string equality and nulls.

    Grouping and joining on it keeps long descriptions out of shuffles. Only strings shorter than a
    SHA-256 hex digest are left unhashed, so hashed and unhashed keys cannot collide.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def row_digest(*values: Column) -> Column:
    """Hash values with SHA-256. Length prefixes distinguish ('ab', 'c'), ('a', 'bc') and nulls."""
    texts = [value.cast("string") for value in values]
    parts = [
        part
        for text in texts
        for part in (F.ifnull(F.octet_length(text), F.lit(-1)), text)
    ]
    return F.sha2(F.concat_ws(":", *parts), 256)


def content_uuid(*values: Column) -> Column:
    """Return a name-based UUID (RFC 9562, version 8) for the values. It is never null."""
    group_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(row_digest(*values), group_pattern, "$1-$2-8$3-8$4-$5")


def key_digest(key: Column) -> Column:
    """Convert a ``compact_key`` to the 32-byte SHA-256 digest of its original string."""
    return F.unhex(
        F.when(F.octet_length(key) < _DIGEST_LENGTH, F.sha2(key, 256)).otherwise(key)
    )


def pack_key(key: Column) -> Column:
    """Encode a string as binary, reversible with ``unpack_key``; a UUID takes 16 bytes, not 36.

    Hex strings do not compress in shuffles. Non-UUID strings of 16 bytes or more get one padding
    byte, so the length distinguishes them from packed UUIDs.
    """
    size = F.octet_length(key)
    raw_bytes = key.cast("binary")
    return (
        F.when(size < _UUID_BYTES, raw_bytes)
        .when(key.rlike(_UUID_PATTERN), F.unhex(F.replace(key, F.lit("-"))))
        .otherwise(F.concat(raw_bytes, F.lit(b"\0")))
    )


def unpack_key(key: Column) -> Column:
    """Decode the output of ``pack_key`` to the original string."""
    size = F.length(key)
    group_pattern = "(.{8})(.{4})(.{4})(.{4})(.{12})"
    return (
        F.when(size < _UUID_BYTES, key.cast("string"))
        .when(
            size == _UUID_BYTES,
            F.regexp_replace(F.lower(F.hex(key)), group_pattern, "$1-$2-$3-$4-$5"),
        )
        .otherwise(key.substr(F.lit(1), size - 1).cast("string"))
    )


def with_packed_uuids(df: DataFrame) -> DataFrame:
    """Apply ``pack_key`` to the warehouse UUID columns present in ``df``."""
    return df.withColumns(
        {c: pack_key(F.col(c)) for c in _UUID_COLUMNS if c in df.columns}
    )


def with_unpacked_uuids(df: DataFrame) -> DataFrame:
    """Undo ``with_packed_uuids``."""
    return df.withColumns(
        {c: unpack_key(F.col(c)) for c in _UUID_COLUMNS if c in df.columns}
    )
