"""Data sources that support both batch and streaming reads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sunsieve.schemas import RAW_MESSAGES, Columns, to_ddl


class Feed(Protocol):
    """A data source with the same schema in batch and streaming mode."""

    @property
    def batch_limit(self) -> int | None:
        """Maximum number of files or records per micro-batch, or ``None`` for no limit."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available data as a batch DataFrame."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future data as a streaming DataFrame."""


@dataclass(frozen=True)
class ParquetFeed:
    """A Parquet file, or a directory where Parquet files land in arrival order."""

    path: str
    columns: Columns = field(default_factory=RAW_MESSAGES.copy)
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(self.columns)).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = _create_file_stream_reader(spark, self.batch_limit).schema(
            to_ddl(self.columns)
        )
        return reader.parquet(_to_glob_pattern(self.path)).select(*self.columns)


@dataclass(frozen=True)
class JsonLinesFeed:
    """Raw messages in text files, one per line. ``publish_ts`` is the file modification time."""

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read.text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._messages(
            _create_file_stream_reader(spark, self.batch_limit).text(
                _to_glob_pattern(self.path)
            )
        )

    @staticmethod
    def _messages(lines_df: DataFrame) -> DataFrame:
        return lines_df.selectExpr(
            "xxhash64(_metadata.file_path, value) AS message_id",
            "_metadata.file_modification_time AS publish_ts",
            "binary(value) AS payload",
        )


@dataclass(frozen=True)
class KafkaSource:
    """Raw messages on a Kafka topic. Requires Spark's Kafka connector on the classpath.

    The topic should use broker-assigned timestamps (``message.timestamp.type=LogAppendTime``).
    """

    servers: str
    topic: str
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return kafka_to_raw_messages(spark.read.format("kafka").load(**self._options()))

    def stream(self, spark: SparkSession) -> DataFrame:
        limit = {"maxOffsetsPerTrigger": self.batch_limit} if self.batch_limit else {}
        return kafka_to_raw_messages(
            spark.readStream.format("kafka").load(**self._options(), **limit)
        )

    def _options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }


def kafka_to_raw_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages, deriving the message ID from partition and offset."""
    return kafka_df.selectExpr(
        "shiftleft(bigint(`partition`), 48) + `offset` AS message_id",
        "`timestamp` AS publish_ts",
        "coalesce(value, X'') AS payload",
    )


def _create_file_stream_reader(
    spark: SparkSession, batch_limit: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "365000d")
    return reader.option("maxFilesPerTrigger", batch_limit) if batch_limit else reader


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only ``path``; file streams accept directories or globs, not files."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"
