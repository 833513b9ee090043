"""Structured Streaming ingest: bus messages to one checkpointed Parquet folder per feed.

The transport is an argument. ``format="kafka"`` subscribes to the feed topics from
the earliest offsets; any file format (Parquet by default) replays stored messages
with the same ``topic, key, value`` columns. Ingest is shuffle-free: each feed query is
a filter, a JSON decode, a watermark and an append-only file sink.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.times import NEW_YORK
from wayline.schemas import DEFAULT_TOPICS, FEEDS, MESSAGES, FeedTopics
from wayline.session import run_folder
from wayline.sources.messages import decode_feed
from wayline.streaming.landed_files import LandedFiles

WATERMARK = "2 minutes"


@dataclass
class MessageSource:
    """Where messages come from: a Kafka subscription or a folder of message files."""

    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    def read_stream(
        self, spark: SparkSession, topics: FeedTopics = DEFAULT_TOPICS, only: str | None = None
    ) -> DataFrame:
        """The message stream; ``only`` subscribes a bus source to that one topic."""
        if self.format == "kafka":
            reader = (
                spark.readStream.format("kafka")
                .option("subscribe", only or ",".join(topics.all()))
                .option("startingOffsets", "earliest")
                .options(**self.options)
            )
            return reader.load()
        reader = spark.readStream.schema(MESSAGES).format(self.format).options(**self.options)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.load(self.path)


def feed_stream(
    messages: DataFrame,
    feed: str,
    topics: FeedTopics = DEFAULT_TOPICS,
    zone: str = NEW_YORK,
    watermark: str | None = WATERMARK,
) -> DataFrame:
    """Decoded stream of one feed with an event-time watermark.

    Nothing stateful follows the watermark, so rows behind it are still written.
    """
    # Rows per batch, for monitoring.
    decoded = decode_feed(messages, feed, topics, zone).observe("landed", F.count(F.lit(1)).alias("rows"))
    return decoded.withWatermark("timestamp", watermark) if watermark else decoded


def start_parquet_sink(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with its own checkpoint."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start(output)


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for every query; a failure in any one stops the others and is raised at once,
    also while queries before it go on running."""
    try:
        running = list(queries)
        while running:
            running[0].awaitTermination(1)
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            running = [q for q in running if q.isActive]
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


@dataclass
class IngestLayout:
    """Landed folder and checkpoint of each feed under one root.

    ``made_here`` says that this run made the root, so files under it may be removed.
    """

    root: str
    made_here: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> IngestLayout:
        """A new root for one run of ``job``."""
        return cls(f"{run_folder(spark, job)}/ingest", made_here=True)

    def output(self, feed: str) -> str:
        return f"{self.root}/data/{feed}"

    def checkpoint(self, feed: str) -> str:
        return f"{self.root}/checkpoints/{feed}"

    def files(self, spark: SparkSession, feed: str) -> LandedFiles:
        return LandedFiles(spark, self.output(feed), self.made_here)


def start_feed_ingest(
    spark: SparkSession,
    source: MessageSource,
    layout: IngestLayout,
    topics: FeedTopics = DEFAULT_TOPICS,
    zone: str = NEW_YORK,
    feeds: tuple[str, ...] = FEEDS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start one source -> decode -> watermark -> Parquet query per feed.

    With ``available_now=False`` the queries run on, with a batch every ``processing_time``.
    """
    queries = []
    for feed in feeds:
        layout.files(spark, feed).settle()
        # Each query reads only its own topic from a bus; a file replay is filtered.
        stream = feed_stream(source.read_stream(spark, topics, only=topics.topic(feed)), feed, topics, zone)
        queries.append(
            start_parquet_sink(
                stream, layout.output(feed), layout.checkpoint(feed), available_now=available_now,
                processing_time=processing_time,
            )
        )
    return queries


def run_feed_ingest(
    spark: SparkSession,
    source: MessageSource,
    layout: IngestLayout,
    topics: FeedTopics = DEFAULT_TOPICS,
    zone: str = NEW_YORK,
    feeds: tuple[str, ...] = FEEDS,
) -> dict[str, str]:
    """Ingest everything available now into the landed folders; returns feed -> folder."""
    queries = start_feed_ingest(spark, source, layout, topics, zone, feeds, available_now=True)
    await_all(spark, queries)
    return {f: layout.output(f) for f in feeds}


class RunningIngest:
    """The running ingests of all feeds, by feed."""

    def __init__(self, queries: dict[str, StreamingQuery]):
        self.queries = queries
        self._rows: dict[str, dict[int, int]] = {feed: {} for feed in queries}

    def wait_until_landed(self) -> None:
        """Wait until every message that has arrived by now is in its landed folder.

        A failed ingest is raised as soon as it is found.
        """
        for query in self.queries.values():
            query.processAllAvailable()
        self._note_batches()

    def batches(self) -> dict[str, int]:
        """Batches that landed rows so far, per feed.

        Spark keeps the reports of the last hundred batches (``numRecentProgressUpdates``).
        Batches beyond that count if ``wait_until_landed`` was called in between.
        """
        self._note_batches()
        return {feed: sum(n > 0 for n in rows.values()) for feed, rows in self._rows.items()}

    def _note_batches(self) -> None:
        for feed, query in self.queries.items():
            for report in query.recentProgress:
                if "landed" in report.observedMetrics:
                    rows = self._rows[feed]
                    rows[report.batchId] = max(rows.get(report.batchId, 0), report.observedMetrics["landed"].rows)


@contextmanager
def running_feed_ingest(
    spark: SparkSession,
    source: MessageSource,
    layout: IngestLayout,
    interval: str | None = None,
    topics: FeedTopics = DEFAULT_TOPICS,
    zone: str = NEW_YORK,
    feeds: tuple[str, ...] = FEEDS,
) -> Iterator[RunningIngest]:
    """Keep the ingests of all feeds running for the length of a ``with`` block.

    They look for new messages every ``interval`` (``"1 minute"``), by default at once. At the
    end all messages that have arrived are landed and the queries stopped, so that a later
    run goes on from their checkpoints. If one fails, or the block does, all are stopped and
    the error is raised.
    """
    queries = start_feed_ingest(spark, source, layout, topics, zone, feeds, available_now=False, processing_time=interval)
    ingest = RunningIngest(dict(zip(feeds, queries)))
    try:
        yield ingest
        ingest.wait_until_landed()
    finally:
        for query in queries:
            query.stop()
