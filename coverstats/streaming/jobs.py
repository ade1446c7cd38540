"""Structured Streaming jobs over tables that arrive as files in a landing folder.

Every job reads a streaming DataFrame (any file source, Kafka, ...), keeps its state in the
checkpoint folder it is given, and publishes results through ``foreachBatch`` writes that
are idempotent per micro-batch id, so a restart from the checkpoint neither loses nor
repeats rows.

- :func:`start_popularity_stream`: distinct customers per product, updated per micro-batch.
- :func:`start_word_count_stream`: word counts, updated per micro-batch.
- :func:`start_nearest_center_stream`: each arriving point's nearest center, appended; invalid
  rows go to a quarantine.
- :func:`start_weekly_popularity_stream`: distinct customers per product and invoice week,
  with a watermark that drops rows arriving later than the lateness limit.
- :func:`start_coreset_kcenter_stream`: per-batch coresets merged and re-solved after every
  batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverstats.functions.ids import customer_key
from coverstats.functions.text import split_words
from coverstats.functions.vectors import finite_vector
from coverstats.operators import coreset as cs
from coverstats.operators import geometry as geo
from coverstats.sources.points import with_coordinates
from coverstats.streaming.table import KeyedSnapshotTable
from coverstats.session import path_exists

POPULARITY_SCHEMA = "product_id string, popularity bigint"
WORD_COUNT_SCHEMA = "word string, n bigint"

# Keeps state on the disks of the executors, and a bounded part of it in their memory.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(df: DataFrame, checkpoint: str, handler, mode: str, trigger_once: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_popularity_stream(lines: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Distinct customers per product over a stream of invoice lines (any country, any delay).

    State: the (product, customer) pairs seen so far and a count per product, both in the
    checkpoint. Between micro-batches the executors keep it on disk, so it may outgrow their memory.
    Each micro-batch publishes the products whose count changed.
    """
    pairs = (
        lines.where(F.col("quantity") > 0)
        .select("product_id", customer_key("customer_id").alias("customer"))
        .where(F.col("customer").isNotNull())
        .dropDuplicates(["product_id", "customer"])
    )
    counts = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
    table = KeyedSnapshotTable(lines.sparkSession, output, ["product_id"], POPULARITY_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        table.merge(batch.select("product_id", F.col("popularity").cast("bigint")), epoch)

    # The pairs grow with the purchases. A query keeps the settings that it started with.
    conf = lines.sparkSession.conf
    before = {key: conf.get(key, None) for key in _STATE_ON_DISK}
    try:
        for key, value in _STATE_ON_DISK.items():
            conf.set(key, value)
        return _start(counts, checkpoint, publish, "update", trigger_once)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def start_word_count_stream(lines: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Word counts over a stream of text lines; each micro-batch publishes the changed words."""
    counts = lines.select(F.explode(split_words("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    table = KeyedSnapshotTable(lines.sparkSession, output, ["word"], WORD_COUNT_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        table.merge(batch.select("word", F.col("n").cast("bigint")), epoch)

    return _start(counts, checkpoint, publish, "update", trigger_once)


def start_nearest_center_stream(
    points: DataFrame,
    centers: list[list[float]],
    output: str,
    checkpoint: str,
    dim: int = 2,
    time_col: str = "pickup_at",
    trigger_once: bool = True,
) -> StreamingQuery:
    """Assign every arriving point to its nearest center; append assignments per micro-batch.

    A point delivered again, however late, keeps its one assignment: each micro-batch leaves out
    the points that earlier ones assigned. Invalid rows go to ``output/quarantine``.
    """
    cset = geo.centers_from_coordinates(centers)
    spark = points.sparkSession

    def publish(batch: DataFrame, epoch: int) -> None:
        ok = finite_vector(F.col("vec"), dim)
        good = with_coordinates(batch.where(ok).select(F.col("point_id").cast("bigint").alias("id"), "vec"), dim).dropDuplicates(["id"])
        assigned = os.path.join(output, "assignments")
        if path_exists(spark, assigned):
            earlier = spark.read.schema("point_id bigint, epoch bigint").parquet(assigned).where(F.col("epoch") < epoch)
            good = good.join(earlier.select(F.col("point_id").alias("id")), "id", "left_anti")
        out = geo.nearest_center(good, cset, dim)
        out.write.mode("overwrite").parquet(os.path.join(output, "assignments", f"epoch={epoch}"))
        bad = batch.where(~F.coalesce(ok, F.lit(False))).select("point_id", time_col, "vec")
        bad.write.mode("overwrite").parquet(os.path.join(output, "quarantine", f"epoch={epoch}"))

    return _start(points, checkpoint, publish, "append", trigger_once)


def read_assignments(spark, output: str) -> DataFrame:
    """Every assignment appended so far: ``point_id, center_rank, distance``."""
    rows = spark.read.schema("point_id bigint, center_rank int, distance double").parquet(os.path.join(output, "assignments"))
    return rows.select("point_id", "center_rank", "distance")


def start_weekly_popularity_stream(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "14 days",
    trigger_once: bool = True,
) -> StreamingQuery:
    """Distinct customers per product and invoice week (weeks start on Monday).

    The watermark on ``invoice_date`` allows ``lateness``; rows older than that when they
    arrive are dropped, and a week's rows are emitted once the watermark passes its end.
    State per week is released then, so it stays bounded.
    """
    # The instant at which UTC clocks show the stored time: weeks must not depend on the session's zone.
    wall_clock = F.from_utc_timestamp(F.col("invoice_date").cast("timestamp"), F.current_timezone())
    kept = (
        lines.where(F.col("quantity") > 0)
        .select(wall_clock.alias("invoice_date"), "product_id", customer_key("customer_id").alias("customer"))
        .where(F.col("customer").isNotNull())
        .withWatermark("invoice_date", lateness)
    )
    # 1970-01-01 was a Thursday: shifting windows by 4 days makes them start on Mondays.
    week = F.window("invoice_date", "7 days", startTime="4 days")
    pairs = kept.groupBy(week.alias("week"), "product_id", "customer").agg(F.count(F.lit(1)).alias("_n"))
    counts = pairs.groupBy("week", "product_id").agg(F.count(F.lit(1)).alias("popularity"))

    def publish(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(F.date_from_unix_date(F.floor(F.unix_seconds("week.start") / 86400).cast("int")).alias("week"), "product_id", F.col("popularity").cast("bigint"))
        rows.write.mode("overwrite").parquet(os.path.join(output, f"epoch={epoch}"))

    return _start(counts, checkpoint, publish, "append", trigger_once)


def start_coreset_kcenter_stream(
    points: DataFrame,
    output: str,
    checkpoint: str,
    k: int = 10,
    z: int = 100,
    buckets: int = 16,
    dim: int = 2,
    trigger_once: bool = True,
) -> StreamingQuery:
    """k-center with outliers over a stream: per-batch coresets, merged, reduced and re-solved.

    Merge and reduce: the state after a micro-batch is one weighted coreset of everything so
    far, stored as ``state/epoch=<id>``. A micro-batch takes the coreset of its own valid
    points, adds it to the previous state, and when the union has more rows than one coreset
    (L(k+z+1)) reduces it again with a weighted farthest-first traversal; the weights keep
    summing to the number of points seen. Round 2 then runs on the state and the centers are
    written to ``centers/epoch=<id>``. Every write is keyed by the micro-batch id, so a
    replayed micro-batch rewrites the same files.
    """
    spark = points.sparkSession
    m = k + z + 1
    xs = [f"x{i}" for i in range(dim)]
    state_schema = "bucket int, rank int, point_id bigint, weight bigint, " + ", ".join(f"{c} double" for c in xs)

    def previous_state(epoch: int) -> DataFrame | None:
        path = os.path.join(output, "state")
        if not path_exists(spark, path):
            return None
        all_states = spark.read.schema(state_schema + ", epoch bigint").parquet(path)
        before = all_states.where(F.col("epoch") < epoch)
        last = before.agg(F.max("epoch")).collect()[0][0]
        if last is None:
            return None
        return before.where(F.col("epoch") == last).drop("epoch")

    def publish(batch: DataFrame, epoch: int) -> None:
        ok = finite_vector(F.col("vec"), dim)
        good = with_coordinates(
            batch.where(ok).select(F.col("point_id").cast("bigint").alias("id"), "vec", F.lit(1).cast("bigint").alias("weight")),
            dim,
        ).dropDuplicates(["id"])
        core = cs.coreset(good, dim, k, z, buckets)
        prev = previous_state(epoch)
        # Order: the earlier state first, then this batch's coreset, each in (bucket, rank) order.
        parts = core.select(F.lit(1).alias("_part"), "bucket", "rank", "point_id", "weight", *xs)
        if prev is not None:
            parts = prev.select(F.lit(0).alias("_part"), "bucket", "rank", "point_id", "weight", *xs).unionByName(parts)
        keyed = parts.select(
            (F.col("_part").cast("bigint") * F.lit(1 << 40) + F.col("bucket").cast("bigint") * F.lit(1 << 20) + F.col("rank")).alias("id"),
            "point_id",
            "weight",
            *xs,
        ).persist()
        if keyed.count() > buckets * m:
            state = cs.coreset(keyed, dim, k, z, buckets, weighted=True, id_as_point=False)
        else:
            state = keyed.select(F.lit(0).alias("bucket"), F.col("id").alias("_ord"), "point_id", "weight", *xs).withColumn(
                "rank", F.row_number().over(Window.orderBy("_ord")) - 1
            ).drop("_ord")
        state.select("bucket", "rank", "point_id", "weight", *xs).write.mode("overwrite").parquet(
            os.path.join(output, "state", f"epoch={epoch}")
        )
        keyed.unpersist()
        saved = spark.read.schema(state_schema).parquet(os.path.join(output, "state", f"epoch={epoch}"))
        solved = cs.solve_coresets(saved, dim, k, z, 2.0)
        solved.select("rank", "point_id", "initial_guess", "final_guess", "n_guesses").write.mode("overwrite").parquet(
            os.path.join(output, "centers", f"epoch={epoch}")
        )

    return _start(points, checkpoint, publish, "append", trigger_once)
