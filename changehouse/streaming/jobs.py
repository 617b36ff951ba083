"""Structured Streaming over a stream of landed change messages.

The stream has the columns of a landed-message table and arrives in landing order
(from Kafka, or from a folder of landed files).  Each job is a ``DataStreamWriter``
with a checkpoint, so a stop and restart continues where it left off:

* landing: messages stored unchanged under entity and day, redeliveries dropped;
* routing: one output per captured table of the configured database;
* quarantine: unusable messages kept with their raw text and a reason;
* silver: product changes flattened exactly as the daily batch does;
* dimension: each micro-batch applied to the stored product dimension;
* current state: the operational customer table kept up to date;
* hourly counts: changes per table and commit hour under a watermark.

Jobs that write through ``foreachBatch`` name their output by batch id or make the
write idempotent, because a micro-batch can be replayed after a failure.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changehouse.operators import envelope as E
from changehouse.operators import history as H
from changehouse.operators.silver import silver_rows
from changehouse.plans.dimensions import apply_stored
from changehouse.plans.silver import SILVER_INPUT, decode_once
from changehouse.plans.warehouse import Warehouse
from changehouse.sources.files import MESSAGES_SCHEMA
from changehouse.sources.store import BucketedTable, Store, VersionedTable
from changehouse.specs import CUSTOMERS, DATABASE, ENTITIES, PRODUCTS

SERVER = "sales"
# What tells stored messages apart; declared, because a stopped write may leave no file to infer it from.
_STORED = T.StructType([*[f for f in MESSAGES_SCHEMA if f.name in E.MESSAGE_KEY], T.StructField("dt", T.DateType()), T.StructField("batch", T.LongType())])


def landed_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed messages arriving as files in ``folder`` (Parquet), read with the declared schema."""
    reader = spark.readStream.schema(MESSAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], max_per_trigger: int | None = None) -> DataFrame:
    """Change topics read from Kafka from the earliest offset, shaped like a landed-message table.

    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("kafka.isolation.level", "read_committed")
    )
    if max_per_trigger:
        raw = raw.option("maxOffsetsPerTrigger", max_per_trigger)
    return raw.load().select(
        F.lit(None).cast("string").alias("object_key"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.current_timestamp().alias("landed_at"),
    )


def run_available(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query that drains what is available, with its checkpoint.

    Stateful operators keep one state store per shuffle partition, fixed when the
    query first starts and recorded in its checkpoint; adaptive execution does not
    resize them.  ``state_partitions`` is applied only while the query starts, so the
    session's own setting is left as it was.  A query without state needs none: its
    batches are shuffled by the session's setting, so that large ones are not dealt to a
    few tasks.
    """
    if state_partitions is None:
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)


def _cores(stream: DataFrame) -> int:
    """The cluster's cores: the number of state stores of a query that is not given one."""
    return stream.sparkSession.sparkContext.defaultParallelism


def _first_days(batch: DataFrame, table: str) -> dict[str, str | None]:
    """For each value of ``table``, the earliest day on which a copy of one of its messages can be stored; None if any.

    No copy is stored before the broker time that all copies share.
    """
    found = batch.groupBy(table).agg(F.min(F.to_date("kafka_ts")).alias("day"), F.bool_or(F.col("kafka_ts").isNull()).alias("untimed")).collect()
    return {row[table]: None if row["untimed"] or row["day"] is None else row["day"].isoformat() for row in found}


def _day_folders(spark: SparkSession, path: str, first_day: str | None) -> list[str]:
    """The folders ``dt=<day>`` under ``path`` from ``first_day`` on."""
    days = [name for name in Store(spark).children(path) if name.startswith("dt=")]
    return [f"{path}/{name}" for name in days if first_day is None or name >= f"dt={first_day}"]


def _not_stored(rows: DataFrame, path: str, days: list[str], batch_id: int) -> DataFrame:
    """Rows whose message no earlier batch stored in the folders ``days`` under ``path``.

    Output of this batch, left by a stopped attempt, does not count.
    """
    if not days:
        return rows
    stored = rows.sparkSession.read.schema(_STORED).option("basePath", path).parquet(*days).where(F.col("batch") < batch_id)
    return rows.join(stored.select(*E.MESSAGE_KEY), list(E.MESSAGE_KEY), "left_anti")


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows by day, and by entity before that if they name one.

    A batch that runs again replaces what it wrote before.
    """
    placed = rows.withColumn("batch", F.lit(batch_id).cast("long"))
    by = [name for name in ("entity", "dt") if name in rows.columns]
    writer = placed.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by, "batch").parquet(path)


def land_bronze(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Store each message once, unchanged, under its entity and the UTC day of its broker time.

    However late a message or a copy of it lands, it is compared with what its day already
    holds: copies share the broker time.  Without one, the day is that of landing.  Each day
    of an entity is one file a batch, or several if it is large.  All entities of a batch are
    compared and written together.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("entity", F.element_at(F.split("topic", r"\."), -1)).where(F.col("entity").isNotNull()).persist()
        first, days = _first_days(batch, "entity"), []
        for folder in Store(batch.sparkSession).children(path):
            entity = unquote(folder.removeprefix("entity="))  # Spark escapes some characters in folder names
            if entity in first:
                days += _day_folders(batch.sparkSession, f"{path}/{folder}", first[entity])
        # Copies are few: dealt out first, the messages are sorted once and not on both sides of the shuffle.
        rows = batch.repartition(*E.MESSAGE_KEY).dropDuplicates(list(E.MESSAGE_KEY)).select(
            "topic",
            "kafka_partition",
            "kafka_offset",
            "entity",
            F.to_date(F.coalesce("kafka_ts", "landed_at")).alias("dt"),
            "kafka_ts",
            "msg_key",
            "value",
        )
        _store(_not_stored(rows, path, days, batch_id), path, batch_id)
        batch.unpersist()

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def route_tables(
    stream: DataFrame, root: str, checkpoint: str, database: str = DATABASE, tables=tuple(e.table for e in ENTITIES), server: str = SERVER
) -> StreamingQuery:
    """Split the stream by captured table into one output folder per table.

    Only topics ``<server>.<database>.<table>`` of the given tables count.
    """
    parts = F.split("topic", r"\.")
    wanted = F.col("topic").isin(*[f"{server}.{database}.{table}" for table in tables])
    routed = stream.where(wanted).select(
        F.element_at(parts, -2).alias("database"),
        F.element_at(parts, -1).alias("table"),
        "kafka_partition",
        "kafka_offset",
        "value",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for table in tables:
            rows = batch.where(F.col("table") == table)
            rows.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")
        batch.unpersist()

    return run_available(routed.writeStream.foreachBatch(write), checkpoint)


def routed_counts(spark: SparkSession, root: str, database: str = DATABASE, tables=tuple(e.table for e in ENTITIES)) -> DataFrame:
    """Distinct messages routed to each table folder."""
    parts = []
    for table in tables:
        rows = spark.read.parquet(f"{root}/{table}")
        parts.append(
            rows.select("kafka_partition", "kafka_offset").distinct().agg(F.count(F.lit(1)).alias("messages"))
            .select(F.lit(database).alias("database"), F.lit(table).alias("table"), "messages")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refine(stream: DataFrame, silver_root: str, rejects_path: str, checkpoint: str, entities=ENTITIES) -> StreamingQuery:
    """Flatten good changes of every entity into its silver table and keep the others with a reason.

    Each batch is read and parsed once.  A message is stored once, at its earliest landing:
    copies in one batch collapse, and a copy in a later batch is found in silver, however
    late it lands, because no copy lands before the broker time they share.  Tables that a
    batch holds no good change of are neither read nor written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_once(batch, entities)
        good = decoded.where(F.col("reason").isNull())
        first = _first_days(good, "topic")
        bad = decoded.where(F.col("reason").isNotNull() & (F.col("reason") != E.TOMBSTONE))
        bad.select(*E.MESSAGE_KEY, F.col("value").alias("raw"), "reason", "landed_at").write.mode("overwrite").parquet(
            f"{rejects_path}/batch={batch_id}"
        )
        for entity in entities:
            if entity.topic not in first:
                continue
            valid = good.where(F.col("topic") == entity.topic)
            landed = E.first_landing(valid.select(*E.MESSAGE_KEY, *SILVER_INPUT, "landed_at"), SILVER_INPUT)
            path = f"{silver_root}/{entity.table}"
            new = _not_stored(landed, path, _day_folders(batch.sparkSession, path, first[entity.topic]), batch_id)
            _store(silver_rows(new, entity, keep=tuple(E.MESSAGE_KEY)), path, batch_id)
        decoded.unpersist()

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path)
    return rows.groupBy(*E.MESSAGE_KEY, "raw", "reason").agg(F.min("landed_at").alias("landed_at"))


def stream_dimension(stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> StreamingQuery:
    """Apply each micro-batch of product changes to the stored product dimension.

    The dimension (with its applied orders) is the state: a replayed batch, or a
    redelivered message in a later batch, is not above the applied order and
    changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        apply_stored(warehouse, H.dimension_changes(batch, PRODUCTS), PRODUCTS)

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def current_state(
    stream: DataFrame, table: BucketedTable, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep a current-state copy of the customer table: per id the highest-ordered change wins.

    The winning change per id lives in Spark's state store (a streaming ``max``
    aggregation in update mode); each micro-batch upserts the ids it changed into
    the target table and writes only the buckets they lie in.  Deleted ids keep their winning delete, so an older change
    landing later cannot bring them back.
    """
    decoded = E.decode_messages(stream, (CUSTOMERS,)).where(F.col("reason").isNull())
    after = F.col("after")
    latest = decoded.groupBy("id").agg(
        F.max(
            F.struct(
                "seq",
                "seq_row",
                "op",
                after["FirstName"].alias("first_name"),
                after["LastName"].alias("last_name"),
                after["Email"].alias("email"),
                after["PhoneNumber"].alias("phone_number"),
                after["Gender"].alias("gender"),
                F.date_from_unix_date(after["DateOfBirth"]).alias("date_of_birth"),
            )
        ).alias("w")
    )
    rows = latest.select("id", "w.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the state behind it would be computed for each use
        touched = table.touched(batch)
        stored = table.keyed(touched)
        merged = batch if stored is None else stored.join(batch.select("id"), "id", "left_anti").unionByName(batch)
        table.commit(merged, touched)
        batch.unpersist()

    return run_available(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint, state_partitions or _cores(stream))


def hourly_counts(
    stream: DataFrame, table: VersionedTable, checkpoint: str, delay: str = "4 days", state_partitions: int | None = None
) -> StreamingQuery:
    """Changes per table and commit hour; changes more than ``delay`` behind the newest commit are dropped.

    Redeliveries share their commit time and are dropped within the watermark.
    Windows are upserted into the target as their counts grow, so the table holds
    every window once the stream is drained.
    """
    decoded = E.decode_messages(stream, ENTITIES).where(F.col("reason").isNull())
    events = decoded.select(*E.MESSAGE_KEY, "table", F.timestamp_millis("source_ts_ms").alias("commit_ts"))
    events = events.withWatermark("commit_ts", delay).dropDuplicatesWithinWatermark(list(E.MESSAGE_KEY))
    counts = events.groupBy("table", F.window("commit_ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("changes"))
    rows = counts.select(
        "table", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "changes"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the state behind it would be computed for each use
        stored = table.read("rows")
        merged = (
            batch
            if stored is None
            else stored.join(batch.select("table", "window_start"), ["table", "window_start"], "left_anti").unionByName(batch)
        )
        table.write({"rows": merged}, {"batch": batch_id})
        batch.unpersist()

    return run_available(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint, state_partitions or _cores(stream))
