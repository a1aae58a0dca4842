"""Message topics backed by Kafka or by a Parquet folder that emulates a broker.

Both read and write rows of `message_id`, `arrived_at` and `payload`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from beatwatch.schemas import MESSAGE_COLUMNS, Table
from beatwatch.sources import files
from beatwatch.sources.stores import FolderStore
from beatwatch.workspace import checkpoint

BATCH_MESSAGES = 100_000_000
# Approximate compressed message size, used to convert a message limit to `maxBytesPerTrigger`.
STORED_BYTES_PER_MESSAGE = 64

# Parsing costs far more than reading, so use small row groups to let consumers run more tasks.
_SMALL_ROW_GROUPS = {"parquet.block.size": 8 * 1024**2}


class Topic(ABC):
    """A topic of unkeyed text messages that can be published to and read as a stream."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Publish a batch of messages and return the published rows."""

    @abstractmethod
    def subscribe(self) -> DataFrame:
        """Read the topic as a streaming DataFrame, in micro-batches of bounded size."""


class FolderTopic(Topic):
    """A topic or topic archive stored as a Parquet file or folder."""

    def __init__(
        self, spark: SparkSession, path: str, batch_messages: int = BATCH_MESSAGES
    ):
        self.spark = spark
        self.read_options = {
            "maxBytesPerTrigger": batch_messages * STORED_BYTES_PER_MESSAGE
        }
        root, _, name = path.rstrip("/").rpartition("/")
        self.store = FolderStore(spark, root if "/" in path.rstrip("/") else ".")
        self.table = Table(name, MESSAGE_COLUMNS)
        self.path = self.store.path(name)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        if not files.exists(self.spark, self.path):
            return self.table.empty(self.spark)
        return self.store.read_folder(self.table, self.path)

    def last_id(self) -> int:
        """Return the highest message id, or 0 if the topic is empty."""
        return self.read().selectExpr("max(message_id)").first()[0] or 0

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Publish a batch. Named batches are written only once; unnamed ones are numbered."""
        batch_name = batch_name or f"{len(self._deliveries()):06d}"
        df = self.table.conform(messages)
        folder = self.store.deliver(
            self.table.name, df, batch_name, **_SMALL_ROW_GROUPS
        )
        return self.spark.read.schema(self.table.ddl).parquet(folder)

    def unpublished(self, messages: DataFrame) -> DataFrame:
        """Return the messages that are not in any committed batch."""
        batch_paths = self._deliveries()
        if not batch_paths:
            return messages
        published = self.spark.read.schema(self.table.ddl).parquet(*batch_paths)
        return messages.join(published, ["message_id", "arrived_at"], "left_anti")

    def subscribe(self) -> DataFrame:
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        pattern = f"{files.escape_glob(self.store.root)}/{{{files.escape_glob(self.table.name)}}}"
        reader = self.spark.readStream.schema(self.table.ddl).options(
            **self.read_options
        )
        return reader.parquet(pattern, recursiveFileLookup=True)

    def _deliveries(self) -> list[str]:
        return files.list_complete_subfolders(self.spark, self.path)


class KafkaTopic(Topic):
    """A topic at `kafka://host:9092,host:9092/name?option=value`, using Spark's Kafka connector.

    The broker assigns ids and arrival times itself, and delivery is at least once.
    """

    FORMAT = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        start_at_latest: bool,
        batch_messages: int,
    ):
        self.spark = spark
        url = urlsplit(address)
        self.name = url.path.strip("/")
        self.options = {
            "kafka.bootstrap.servers": url.netloc,
            **dict(parse_qsl(url.query)),
        }
        self.read_options = {
            "subscribe": self.name,
            "startingOffsets": "latest" if start_at_latest else "earliest",
            "maxOffsetsPerTrigger": str(batch_messages),
            **self.options,
        }

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> DataFrame:
        messages = checkpoint(messages)
        values = messages.selectExpr("payload AS value")
        values.write.save(
            format=self.FORMAT, mode="append", topic=self.name, **self.options
        )
        return messages

    def subscribe(self) -> DataFrame:
        records = self.spark.readStream.load(format=self.FORMAT, **self.read_options)
        return from_kafka_records(records)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids are unique and increase within each partition."""
    return records.selectExpr(
        "shiftleft(`offset`, 16) + `partition` AS message_id",
        "`timestamp` AS arrived_at",
        "CAST(value AS string) AS payload",
    )


def open_topic(
    spark: SparkSession,
    address: str,
    start_at_latest: bool = False,
    batch_messages: int = BATCH_MESSAGES,
) -> Topic:
    """Open the topic at a `kafka://` address or a path."""
    if address.startswith("kafka://"):
        return KafkaTopic(spark, address, start_at_latest, batch_messages)
    return FolderTopic(spark, address, batch_messages)
