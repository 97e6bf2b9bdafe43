"""Path aliases for files whose names Spark rejects.

Spark does not read files whose names start with '_' or '.' or contain ':'. A single rule in a
Hadoop ViewFs mount table exposes any file on a file system under an accepted name. Executors then
read the file in place, with the usual input splits, and nothing is copied.
"""

import hashlib
import re
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from advertmart.filesystem import is_checksum_unsupported
from advertmart.functions.urls import percent_decode

_SPARK_REJECTED_NAME_PATTERN = re.compile(
    r"/(?:[_.][^/]*|[^/]*:[^/]*|[^/]*\._COPYING_)\Z"
)
_FILESYSTEM_URI_PATTERN = re.compile(r"(?s)([^:/]+:(?://[^/]*)?)/(.*)")

_MOUNT_RULE = "fs.viewfs.mounttable.{table}.linkRegex.^/[^/]+/([^/]+)/plain$"
_ALIAS_PATTERN = r"\Aviewfs://plain-names-[0-9a-f]+/(.*)/plain\z"
_RAW_LOCAL_SCHEME = "rawfile"


def alias_unreadable_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the qualified ``paths``, replacing any that Spark would reject with an alias.

    The mount rules stay in the session configuration, because a scan may run at any later time.
    """
    readable_paths, settings = [], {}
    for path in paths:
        if _SPARK_REJECTED_NAME_PATTERN.search(path):
            path, mount_settings = _build_alias(path)
            settings |= mount_settings
        readable_paths.append(path)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return readable_paths


def resolve_original_path(path: Column) -> Column:
    """Map a path returned by ``alias_unreadable_paths`` back to the original path."""
    original = percent_decode(F.regexp_extract(path, _ALIAS_PATTERN, 1))
    return F.when(path.rlike(_ALIAS_PATTERN), original).otherwise(path)


def _build_alias(path: str) -> tuple[str, dict[str, str]]:
    """Return a ViewFs URI that encodes ``path``, and the settings needed to resolve it."""
    fs_uri, file_path = _FILESYSTEM_URI_PATTERN.fullmatch(path).groups()
    target, settings = fs_uri, {}
    if is_checksum_unsupported(path):
        target = f"{_RAW_LOCAL_SCHEME}:"
        settings[f"fs.{_RAW_LOCAL_SCHEME}.impl"] = (
            "org.apache.hadoop.fs.RawLocalFileSystem"
        )
    # Hadoop caches a mount table's settings on first use, so each file system gets its own table.
    table = f"plain-names-{hashlib.sha256(target.encode()).hexdigest()[:16]}"
    settings[_MOUNT_RULE.format(table=table)] = f"{target}/$1"
    return (
        f"viewfs://{table}/{quote(fs_uri, safe='')}/{quote(file_path, safe='')}/plain",
        settings,
    )
