"""Parquet folders whose files are bucketed by one column.

Spark supports bucketing only through its catalog, so each folder is temporarily registered as a
uniquely named external table while a read is planned or a write runs.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from advertmart.filesystem import HIGH_COMPRESSION_CODEC, isolated_staging_options


@dataclass(frozen=True)
class BucketedFolder:
    spark: SparkSession
    path: str
    schema: StructType
    column: str
    buckets: int

    def read(self) -> DataFrame:
        """Return a snapshot of the rows. Joins and aggregations on ``column`` do not shuffle it."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame, bucket_key: Column) -> None:
        """Append at most one file per bucket, setting ``column`` to ``bucket_key`` post-shuffle."""
        bucketed_df = df.repartition(self.buckets, bucket_key).withColumn(
            self.column, bucket_key
        )
        with self._in_catalog() as table_name:
            bucketed_df.to(self.schema).write.insertInto(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        table_name = f"advertmart_{uuid.uuid4().hex}"
        options = {
            **isolated_staging_options(),
            "__globPaths__": "false",
            "compression": HIGH_COMPRESSION_CODEC,
        }
        columns = (
            f"`{field.name}` {field.dataType.simpleString()}" for field in self.schema
        )
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({", ".join(columns)}) USING parquet
                OPTIONS ({", ".join(f"'{key}' '{value}'" for key, value in options.items())})
                CLUSTERED BY ({self.column}) INTO {self.buckets} BUCKETS LOCATION :path""",
            {"path": self.path},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
