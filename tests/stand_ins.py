"""Fake Kafka and MongoDB connectors backed by a local directory.

They accept the options and columns documented for the real connectors, so tests can verify our side
of the integration without a server. Each topic has a single partition.
"""

import json
import pickle
import sys
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import datasource

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load(path: Path) -> dict:
    return pickle.loads(path.read_bytes()) if path.exists() else {}


class FakeKafkaDataSource(datasource.DataSource):
    """`kafka.bootstrap.servers` is the folder. A reader leaves its options beside the topic."""

    @classmethod
    def name(cls):
        return "stand_in_broker"

    def schema(self):
        return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        return _TopicReader(self._topic("subscribe"))

    def simpleStreamReader(self, schema):
        topic_path = self._topic("subscribe")
        topic_path.with_suffix(".options").write_text(json.dumps(dict(self.options)))
        return _TopicStreamReader(topic_path, self.options)

    def writer(self, schema, overwrite):
        return _Writer(self._topic("topic"))

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self._topic("topic"))

    def _topic(self, option_key):
        return Path(self.options["kafka.bootstrap.servers"], self.options[option_key])


class FakeMongoDataSource(datasource.DataSource):
    """`connection.uri` is the folder. Only replacing upserts go by `_id`."""

    @classmethod
    def name(cls):
        return "stand_in_documents"

    def writer(self, schema, overwrite):
        options = self.options
        collection_path = Path(
            options["connection.uri"], options["database"], options["collection"]
        )
        is_upsert = (
            options["operationType"] == "replace"
            and options["upsertDocument"] == "true"
        )
        return _Writer(collection_path, key="_id" if is_upsert else None)


@dataclass
class _RowsCommitMessage(datasource.WriterCommitMessage):
    rows: list[dict]


@dataclass
class _WriterMixin:
    path: Path
    key: str | None = None

    def write(self, iterator):
        return _RowsCommitMessage([row.asDict() for row in iterator])

    def commit(self, messages, batchId=None):
        records = load(self.path)
        for row in (row for message in messages for row in message.rows):
            records[row[self.key] if self.key else len(records)] = row
        self.path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = self.path.with_suffix(".draft")
        temp_path.write_bytes(pickle.dumps(records))
        temp_path.replace(self.path)


class _Writer(_WriterMixin, datasource.DataSourceWriter):
    pass


class _StreamWriter(_WriterMixin, datasource.DataSourceStreamWriter):
    pass


def _read_records(topic_path: Path) -> list[tuple]:
    appended_at = datetime(2025, 3, 1, tzinfo=UTC)
    return [
        (None, row["value"], 0, offset, appended_at)
        for offset, row in load(topic_path).items()
    ]


@dataclass
class _TopicReader(datasource.DataSourceReader):
    topic: Path

    def read(self, partition):
        return iter(_read_records(self.topic))


@dataclass
class _TopicStreamReader(datasource.SimpleDataSourceStreamReader):
    topic: Path
    options: dict

    def initialOffset(self):
        from_latest = self.options["startingOffsets"] == "latest"
        return {"next": len(load(self.topic)) if from_latest else 0}

    def read(self, start):
        limit = int(self.options.get("maxOffsetsPerTrigger", sys.maxsize))
        records = _read_records(self.topic)[start["next"] :][:limit]
        return iter(records), {"next": start["next"] + len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_records(self.topic)[start["next"] : end["next"]])
