"""Structured Streaming jobs: landing logs and change feeds, the continuous
alarm fact and the keyed session table.

Every job is checkpointed, so a stop and restart resumes from the last
committed batch.  The file sinks commit through their metadata log, so a
replayed batch is never written twice; the keyed upsert is idempotent by
construction (re-applying a batch yields the same table).  ``available_now``
processes what has arrived and stops, which is how a scheduled run uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from voltlake.operators.temporal import merge_latest
from voltlake.plans import facts
from voltlake.sources.published import PublishedTable


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def _run(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_stream(spark: SparkSession, source: str, schema: StructType | str, *,
                fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A file-source stream in arrival order, with a fixed schema."""
    r = spark.readStream.schema(schema).format(fmt)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.load(source)


def land_stream(stream: DataFrame, sink: str, checkpoint: str, *,
                partition_cols: tuple[str, ...] = ("dt", "hr"), fmt: str = "parquet",
                available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append every arriving row to ``sink`` partitioned by ``partition_cols``."""
    w = (stream.writeStream.format(fmt).outputMode("append")
         .option("checkpointLocation", checkpoint).partitionBy(*partition_cols))
    return _run(_trigger(w, available_now, interval).start(sink), available_now)


def split_changes(stream: DataFrame, sink: str, checkpoint: str, *,
                  available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Route each change envelope into the landing table of its source table.

    The sink is partitioned by ``table`` and ``dt``, so ``sink/table=<name>``
    is one landing table per source table; ``data`` stays raw JSON text.
    """
    rows = stream.select("database", "table", "type", "ts", "data", "dt")
    return land_stream(rows, sink, checkpoint, partition_cols=("table", "dt"),
                       available_now=available_now, interval=interval)


def alarm_stream(stream: DataFrame, dim: DataFrame, faults: DataFrame, sink: str,
                 checkpoint: str, *, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """The alarm fact computed continuously and appended to event-date partitions.

    The vehicle dimension and the fault dictionary are static sides of
    stream-static joins; each micro-batch joins only its own reports.
    """
    alarms = facts.fact_alarm(stream, dim, faults)
    return land_stream(alarms, sink, checkpoint, partition_cols=("dt",),
                       available_now=available_now, interval=interval)


SESSION_BUCKETS = 64


def upsert_sessions(stream: DataFrame, table_path: str, checkpoint: str, *,
                    buckets: int = SESSION_BUCKETS, available_now: bool = True,
                    interval: str = "1 minute") -> StreamingQuery:
    """Keep one current raw version per session, upserting each micro-batch.

    The table is a published one, partitioned by a hash bucket of
    ``session_id``.  A batch reads only the buckets its keys fall in, merges
    them with its rows (newest version by load day, latest milestone, larger
    status) and replaces just those buckets in one step.  Re-running a batch
    after a failure gives the same table, so the upsert is exactly-once.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(
            "bucket", F.pmod(F.xxhash64("session_id"), F.lit(buckets)).cast("string"))
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        table = session_table(batch.sparkSession, table_path)
        current = table.read()
        pool = rows if current is None else current.where(F.col("bucket").isin(touched)).unionByName(rows)
        table.publish(merge_latest(pool, "session_id", facts.session_version_order()), replaced=touched)

    w = (stream.writeStream.foreachBatch(merge_batch)
         .option("checkpointLocation", checkpoint))
    return _run(_trigger(w, available_now, interval).start(), available_now)


def session_table(spark: SparkSession, path: str) -> PublishedTable:
    return PublishedTable(spark, path, ["bucket"])
