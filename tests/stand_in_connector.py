"""A fake Kafka data source with the Spark connector's options and schema that needs no broker.

The bootstrap servers option is a directory with one subdirectory per topic and one file per record.
"""

import itertools
import pickle
import sys
import uuid
from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

# The Kafka connector natively drains a backlog in multiple batches; Python sources need the wrapper.
SPARK_CONF = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}


class _Subscription:
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"], options["subscribe"])
        self.start = options["startingOffsets"]

    def paths(self):
        return sorted(self.folder.glob("*"))

    def first_offset(self):
        return {"earliest": 0, "latest": len(self.paths())}[self.start]

    def records(self, start_offset, end_offset=None):
        for offset, path in enumerate(
            self.paths()[start_offset:end_offset], start_offset
        ):
            key, value, sent_at = pickle.loads(path.read_bytes())
            yield key, value, self.folder.name, 0, offset, sent_at, 0


class _BatchReader(_Subscription, DataSourceReader):
    def read(self, partition):
        return self.records(self.first_offset())


class _StreamReader(_Subscription, DataSourceStreamReader):
    def initialOffset(self):
        return {"next": self.first_offset()}

    def latestOffset(self):
        return {"next": len(self.paths())}

    def partitions(self, start, end):
        return [InputPartition((start["next"], end["next"]))]

    def read(self, partition):
        return self.records(*partition.value)


class _Writer(DataSourceWriter):
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"], options["topic"])

    def write(self, iterator):
        self.folder.mkdir(parents=True, exist_ok=True)
        for row in iterator:
            record = pickle.dumps((row.key, row.value, datetime.now(UTC)))
            temp_path = self.folder.with_name(f"draft-{uuid.uuid4()}")
            temp_path.write_bytes(record)
            # Creating a hard link is atomic and fails if another task has claimed the offset.
            for offset in itertools.count():
                with suppress(FileExistsError):
                    (self.folder / f"{offset:09}").hardlink_to(temp_path)
                    break
        return WriterCommitMessage()


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset long,"
            " timestamp timestamp, timestampType int"
        )

    def reader(self, schema):
        return _BatchReader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)


def register(spark):
    """Register the data source with ``spark`` and return its format name."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()
