"""Streaming jobs: tag rows with dead letters, project state, category counts, signal.

Every job checkpoints its offsets (and state) under ``checkpoint`` and commits a
micro-batch only after its writes succeed. Tag rows are loads of the raw tag table, which
knows the batches it holds, and so does the table of project states. Other writes go to a folder per batch id and replace that folder.
Either way a batch replayed after a restart adds no second copy. ``available_now`` drains what has arrived and stops;
without it the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantscope.config import DEFAULT_FUNDER, DEFAULT_URL_PREFIX
from grantscope.functions.dates import epoch_ms_to_date
from grantscope.operators.marts import keyword_tags, project_signal
from grantscope.session import hadoop_fs
from grantscope.sinks.keyed import upsert
from grantscope.sinks.tables import TAG_COLUMNS, load_rows
from grantscope.streaming.decode import dead_letter_messages, dead_letters, decode_messages, message_tag_rows


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:010d}"


def committed_batches(spark: SparkSession, base: str) -> list[int]:
    """Batch ids whose folder under ``base`` holds a completed write."""
    fs, jbase = hadoop_fs(spark, base)
    if not fs.exists(jbase):
        return []
    done = []
    for status in fs.listStatus(jbase):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _write_dead_letters(decoded: DataFrame, out: str, batch_id: int) -> None:
    """Each dead letter as a keyed JSON message, with the place of the message that failed."""
    dead_letter_messages(dead_letters(decoded)).write.mode("overwrite").parquet(batch_folder(out, batch_id))


def start_tag_stream(
    events: DataFrame, keywords, tag_table: str, dead_letter_folder: str, checkpoint: str,
    url_prefix: str = DEFAULT_URL_PREFIX, available_now: bool = True,
) -> StreamingQuery:
    """Tag every valid message and route the failures to dead letters.

    Each batch is one load of the raw tag table ``tag_table``, so its rows reach the marts like
    those of a batch ingest. The table remembers the last batch of every stream, named by its
    checkpoint: a batch that comes again after a restart adds nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist()
        rows = message_tag_rows(decoded, keywords, url_prefix)
        order = ["event_partition", "event_offset", "keyword"]
        load_rows(rows, tag_table, TAG_COLUMNS, order, allow_empty=True, batch=(checkpoint, batch_id))
        _write_dead_letters(decoded, dead_letter_folder, batch_id)
        decoded.unpersist()

    return _start(events, handle, checkpoint, available_now)


def start_dead_letter_stream(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Only the failures of a message stream, without tagging the rest."""
    return _start(events, lambda batch, n: _write_dead_letters(decode_messages(batch), out, n), checkpoint, available_now)


def start_decode_stream(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write every decoded message to a Parquet file sink (exactly once)."""
    from grantscope.streaming.decode import decoded_view

    writer = decoded_view(decode_messages(events)).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out)


def _deciding_messages(events: DataFrame) -> DataFrame:
    decoded = decode_messages(events)
    usable = decoded.where(F.col("event_key").isNotNull() & (F.col("event_value").isNull() | F.col("is_valid")))
    message = F.struct(
        F.col("event_offset").alias("last_offset"),
        F.col("event_value").isNull().alias("is_delete"),
        "project_id", "title", "status", "lead_funder", "grant_category",
        epoch_ms_to_date(F.col("start_ms")).alias("start_date"),
        epoch_ms_to_date(F.col("end_ms")).alias("end_date"),
    )
    return usable.groupBy("event_key").agg(F.max_by(message, F.struct("event_offset", "event_partition")).alias("m"))


def start_state_stream(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current state of every project key, upserting by the newest message.

    A streaming aggregate holds the deciding message per key; each batch merges the keys it
    changed into the keyed table ``out`` (update, insert, or delete for a NULL value).
    """

    def merge(changed: DataFrame, batch_id: int) -> None:
        upsert(changed.select("event_key", "m.*"), out, "event_key", F.col("is_delete"), (checkpoint, batch_id))

    return _start(_deciding_messages(events), merge, checkpoint, available_now, mode="update")


def start_category_count_stream(events: DataFrame, keywords, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct streamed projects per category, updated after every batch."""
    rows = message_tag_rows(decode_messages(events), keywords)
    pairs = rows.select("category", "project_id").dropDuplicates(["category", "project_id"])
    counts = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("projects"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(f"{out}/counts", batch_id))

    return _start(counts, write, checkpoint, available_now, mode="complete")


def start_signal_stream(
    events: DataFrame, keywords, out: str, checkpoint: str, funder: str = DEFAULT_FUNDER, as_of=None,
    url_prefix: str = DEFAULT_URL_PREFIX, available_now: bool = True,
) -> StreamingQuery:
    """The project signal over streamed tag rows, rebuilt after every batch.

    The newest row per (project_id, keyword) is the one of the highest offset among
    rows of the funder; the streaming aggregate keeps exactly those rows.
    """
    rows = message_tag_rows(decode_messages(events), keywords, url_prefix)
    mine = rows.where(F.col("lead_funder") == F.lit(funder))
    latest = mine.groupBy("project_id", "keyword").agg(
        F.max_by(F.struct(*TAG_COLUMNS), F.col("event_offset")).alias("r")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        tags = keyword_tags(batch.select("r.*"))
        project_signal(tags, as_of).write.mode("overwrite").parquet(batch_folder(f"{out}/signal", batch_id))

    return _start(latest, write, checkpoint, available_now, mode="complete")


def read_batches(spark: SparkSession, base: str, schema: str, columns: list[str]) -> DataFrame:
    """All committed batch folders under ``base`` as one frame."""
    if not committed_batches(spark, base):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(base).select(*columns)


def read_latest_batch(spark: SparkSession, base: str, schema: str, columns: list[str]) -> DataFrame:
    """The folder of the newest committed batch (a full snapshot)."""
    done = committed_batches(spark, base)
    if not done:
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(batch_folder(base, done[-1])).select(*columns)
