"""Replay recorded messages through the streaming jobs against Kafka and MongoDB.

Connection details come from the session config to keep credentials out of the code. If they are
not set, the jobs fall back to file-based sources and sinks and log a warning.
"""

import logging
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickladder.operators.messages import score_entries, stats_entries
from tickladder.operators.moving_stats import WINDOW_KEY
from tickladder.plans import inputs
from tickladder.sinks.targets import CollectionTargets, DocumentFiles, FolderTargets
from tickladder.sources.topics import FolderTopic, KafkaTopic, Topic
from tickladder.storage import new_workspace
from tickladder.streaming.loading import read_shard_totals, start_loading
from tickladder.streaming.runner import StreamSettings, start_stages
from tickladder.streaming.scoring import start_scoring
from tickladder.streaming.stats import start_moving_stats

logger = logging.getLogger(__name__)

BROKERS_SETTING = "spark.tickladder.kafka.servers"
DATABASE_SETTING = "spark.mongodb.write.database"
START_SETTING = "spark.tickladder.kafka.startAt"
BATCH_LIMIT_SETTING = "spark.tickladder.kafka.batchLimit"
# Settings with this prefix are passed through to the Kafka client.
CLIENT_PREFIX = "spark.tickladder.kafka.client."

# Kafka consumer defaults, overridden by settings under `CLIENT_PREFIX`.
_CONSUMER_OPTIONS = {"max.poll.records": 500, "session.timeout.ms": 30_000}


def broker_topic_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics, scoring and loading streams and summarize output per job and label.

    If brokers are configured, the recorded messages are first published to run-specific topics.
    By default, all streams start at the earliest offset and read at most one million ticks or
    scores per micro-batch. Only the tick consumers tolerate data loss.
    """
    output = new_workspace(spark, "broker")
    servers = spark.conf.get(BROKERS_SETTING, None)
    if not servers:
        logger.warning("%s is not set; using folders as topics", BROKERS_SETTING)

    def create_topic(name: str, tolerate_loss: bool = False) -> Topic:
        if not servers:
            return FolderTopic(f"{output}/{name}")
        return _build_kafka_topic(spark, f"{basename(output)}-{name}", tolerate_loss)

    def prepare_input_topic(name: str, tolerate_loss: bool = False) -> Topic:
        recorded_topic = inputs.topic(data_dir, name, tolerate_loss)
        if not servers:
            return recorded_topic
        topic = create_topic(name, tolerate_loss)
        null_keys = {
            "symbol": F.lit(None).cast("string"),
            "ts": F.lit(None).cast("timestamp"),
        }
        topic.append(recorded_topic.read(spark).withColumns(null_keys))
        return topic

    ticks = prepare_input_topic("tick_messages", tolerate_loss=True)
    stats = prepare_input_topic("stats_messages")
    scores = prepare_input_topic("zscore_messages")
    stats_sink = create_topic("stats")
    scores_sink = create_topic("zscores")
    routes = inputs.routes(spark, data_dir)
    targets = FolderTargets(f"{output}/targets")
    stages = {
        "stats": lambda conf: start_moving_stats(
            spark, ticks, stats_sink, f"{output}/ticks", conf
        ),
        "score": lambda conf: start_scoring(spark, ticks, stats, scores_sink, conf),
        "load": lambda conf: start_loading(
            spark, scores, routes, targets, f"{output}/load", conf
        ),
    }
    batch_limit = int(spark.conf.get(BATCH_LIMIT_SETTING, "1000000"))
    settings = StreamSettings(
        f"{output}/checkpoint", backlog=True, batch_limit=batch_limit
    )
    start_stages(stages, settings).wait()
    return _count_per_label(
        stats=stats_entries(stats_sink.read(spark)).select(*WINDOW_KEY).distinct(),
        score=score_entries(scores_sink.read(spark)).select(*WINDOW_KEY).distinct(),
        load=targets.read(spark).select(*WINDOW_KEY),
    )


def document_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scores into one collection per target; return consumed and loaded counts per shard.

    The connector reads its connection URI from `spark.mongodb.write.connection.uri`.
    """
    output = new_workspace(spark, "documents")
    if database := spark.conf.get(DATABASE_SETTING, None):
        targets = CollectionTargets(database)
    else:
        targets = DocumentFiles(f"{output}/collections")
        logger.warning(
            "%s is not set; exporting to %s", DATABASE_SETTING, targets.export_path
        )
    source = inputs.topic(data_dir, "zscore_messages")
    routes = inputs.routes(spark, data_dir)
    settings = StreamSettings(f"{output}/checkpoint", backlog=True)
    start_loading(spark, source, routes, targets, output, settings).wait()
    return read_shard_totals(spark, output)


def _build_kafka_topic(
    spark: SparkSession, name: str, tolerate_loss: bool = False
) -> KafkaTopic:
    """Build a `KafkaTopic` from the session's brokers, start position and client options."""
    overrides = {
        key.removeprefix(CLIENT_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(CLIENT_PREFIX)
    }
    servers = spark.conf.get(BROKERS_SETTING)
    start_at = spark.conf.get(START_SETTING, "earliest")
    return KafkaTopic(
        servers, name, start_at, tolerate_loss, _CONSUMER_OPTIONS | overrides
    )


def _count_per_label(**results: DataFrame) -> DataFrame:
    job_dfs = (df.withColumn("job", F.lit(job)) for job, df in results.items())
    grouped = reduce(DataFrame.unionByName, job_dfs).groupBy("job", "window_label")
    return grouped.agg(
        F.count("*").alias("results"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
