"""Structured Streaming jobs over the purchase log and the input-event log.

Both read their table as an append-only file stream under the declared schema, keep
their running state in Spark's state store (aggregation and streaming deduplication,
no Python state) under a checkpoint location, and write
each micro-batch's changed keys to a change table partitioned by batch id.  A
replayed batch overwrites its own partition, so a restart after a stop never counts
twice; the current result is the latest change of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.session import scratch_path
from shoptrail.sources.tables import INPUT_EVENTS_SCHEMA, ORDER_LINES_SCHEMA, table_path


def change_writer(path: str):
    """foreachBatch sink: the batch's updated rows go to ``path/batch_id=N`` (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current table: for every key, its row from the latest batch that changed it."""
    changes = spark.read.parquet(path)
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])


# Bytes of files that one batch takes, about.  Every batch loads and saves all state
# partitions, so many small files are read together.
BATCH_BYTES = 1 << 30


def _file_stream(spark: SparkSession, schema: T.StructType, source: str, max_files: int | None):
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def table_source(folder: str, name: str) -> str:
    """A table of a folder as the source of a file stream, be it one file or a folder of
    part files.  A stream takes a single file only by a pattern that matches it."""
    return table_path(folder, f"{{{name}}}")


def monthly_spend_query(spark: SparkSession, source: str, checkpoint: str, changes: str,
                        max_files: int | None = None):
    """Start the streaming monthly spend per (customer, month), with late lines updating
    their own month.  Two stateful queries share the source: one keeps total and line
    count per key; the other deduplicates (customer, month, order) and counts distinct
    orders, so order state is spread by order id rather than held per customer.
    Returns the list of StreamingQuery objects."""
    def lines():
        stream = _file_stream(spark, ORDER_LINES_SCHEMA, source, max_files)
        return stream.filter(F.col("customer_id").isNotNull()).select(
            "customer_id", F.date_format("order_date", "yyyy-MM").alias("year_month"), "total", "order_id")

    totals = lines().groupBy("customer_id", "year_month").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("lines"))
    orders = (lines().select("customer_id", "year_month", "order_id").dropDuplicates()
              .groupBy("customer_id", "year_month").agg(F.count(F.lit(1)).alias("orders")))
    return [
        totals.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(change_writer(f"{changes}/totals")).start(),
        orders.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/orders")
        .foreachBatch(change_writer(f"{changes}/orders")).start(),
    ]


def monthly_spend_table(spark: SparkSession, changes: str) -> DataFrame:
    """The current (customer, month) table from the two change tables."""
    keys = ["customer_id", "year_month"]
    totals = latest(spark, f"{changes}/totals", keys, ["total", "lines"])
    orders = latest(spark, f"{changes}/orders", keys, ["orders"])
    return totals.join(orders, keys).select(*keys, "total", "lines", "orders")


def event_counts_query(spark: SparkSession, source: str, checkpoint: str, changes: str, max_files: int | None = None):
    """Start the streaming per-(session, channel) profile: distinct events, largest seq
    and mean interval of distinct events.  Resent rows are dropped by streaming
    deduplication on every column, so a repeat in a later batch is not counted."""
    stream = _file_stream(spark, INPUT_EVENTS_SCHEMA, source, max_files)
    distinct = stream.dropDuplicates(list(INPUT_EVENTS_SCHEMA.names))
    agg = distinct.groupBy("session_id", "channel").agg(
        F.count(F.lit(1)).alias("events"), F.max("seq").alias("max_seq"), F.avg("timeInterval").alias("mean_interval"))
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(change_writer(changes)).start())


def run_to_end(query) -> None:
    """Process everything available, then stop (one query or a list of them)."""
    for q in query if isinstance(query, list) else [query]:
        q.processAllAvailable()
    for q in query if isinstance(query, list) else [query]:
        q.stop()


def monthly_spend_stream(spark: SparkSession, folder: str, source: str | None = None,
                         work: str | None = None) -> DataFrame:
    """Consume the purchase log as a stream to its end and return the current
    (customer, month) table.  ``source`` is a landing folder of log files; by default
    the log's own table in ``folder``."""
    work = work or scratch_path(spark, "monthly_spend_stream")
    q = monthly_spend_query(spark, source or table_source(folder, "order_lines"), f"{work}/checkpoint", f"{work}/changes")
    run_to_end(q)
    return monthly_spend_table(spark, f"{work}/changes")


def event_counts_stream(spark: SparkSession, folder: str, source: str | None = None,
                        work: str | None = None) -> DataFrame:
    """Consume the input-event log as a stream to its end and return the current
    (session, channel) profile table."""
    work = work or scratch_path(spark, "event_counts_stream")
    q = event_counts_query(spark, source or table_source(folder, "input_events"), f"{work}/checkpoint", f"{work}/changes")
    run_to_end(q)
    return latest(spark, f"{work}/changes", ["session_id", "channel"], ["events", "max_seq", "mean_interval"])


MONTHLY_SPEND_STREAM_SQL = """
select customer_id, strftime(order_date, '%Y-%m') as year_month, sum(total) as total, count(*) as lines,
       count(distinct order_id) as orders
from order_lines where customer_id is not null group by all
"""

EVENT_COUNTS_STREAM_SQL = """
with d as (select distinct * from input_events)
select session_id, channel, count(*) as events, max(seq) as max_seq, avg(timeInterval) as mean_interval
from d group by all
"""
