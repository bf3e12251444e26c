"""Publishing to topics and reading them back, in files or on Kafka."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

RECORD = "topic string, key string, value string"


def as_records(values: DataFrame, topic: str | None = None) -> DataFrame:
    """The column ``value`` as broker records with a null key, on one topic or each row's own."""
    return values.select((F.lit(topic) if topic else F.col("topic")).alias("topic"),
                         F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value"))


@dataclass(frozen=True)
class Broker:
    """A folder of Parquet records (``fmt='parquet'``), or a Kafka cluster (``fmt='kafka'``).

    ``folder`` is where the files go.  ``options`` are those of the Kafka connector,
    ``kafka.bootstrap.servers`` first of all.
    """

    folder: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, values: DataFrame, topic: str, part: int = 0) -> None:
        """Send the column ``value`` to a topic as the given part of what a job publishes.

        In files, a part that is published again takes its own place.  Kafka keeps
        both, so readers there have to expect repeats after a failure.
        """
        records = as_records(values, topic)
        if self.fmt == "kafka":
            records.write.format("kafka").options(**self.options).save()
        else:
            records.write.mode("overwrite").parquet(f"{self.folder}/{topic}/part={part}")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Everything published to a topic so far: topic, key and value."""
        if self.fmt == "kafka":
            found = spark.read.format("kafka").options(**self.options).option("subscribe", topic).load()
            return found.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
        return spark.read.schema(RECORD).parquet(f"{self.folder}/{topic}").select("topic", "key", "value")

    def stream_to(self, values: DataFrame) -> DataStreamWriter:
        """A writer that sends a stream of ``topic`` and ``value``; the caller adds trigger and checkpoint."""
        writer = as_records(values).writeStream.format(self.fmt)
        return writer.options(**self.options) if self.fmt == "kafka" else writer.option("path", self.folder)
