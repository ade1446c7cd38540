"""The keyed result table keeps the newest value per key across deltas and snapshots."""

from coverstats.streaming import jobs
from coverstats.streaming.table import KeyedSnapshotTable

SCHEMA = "word string, n bigint"


def test_newest_value_wins_across_compactions(spark, workdir):
    table = KeyedSnapshotTable(spark, workdir, ["word"], SCHEMA, compact_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 5)],
        [("b", 3), ("c", 6)],
        [("a", 9)],
    ]
    for epoch, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, SCHEMA), epoch)
        # A replayed micro-batch changes nothing.
        table.merge(spark.createDataFrame([("a", -1)], SCHEMA), epoch)
    assert sorted(tuple(r) for r in table.current().collect()) == [("a", 9), ("b", 3), ("c", 6)]


def test_empty_before_first_batch(spark, workdir):
    assert KeyedSnapshotTable(spark, workdir, ["word"], SCHEMA).current().count() == 0


def test_customers_seen_by_the_popularity_stream_are_kept_on_disk(spark, workdir):
    # Made-up purchases.
    rows = spark.createDataFrame([("a", "1", 1), ("a", " 01", 2), ("a", "2", 1), ("b", "1", 1), ("b", "2", -1)], "product_id string, customer_id string, quantity int")
    rows.write.parquet(f"{workdir}/lines")
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = jobs.start_popularity_stream(spark.readStream.schema(rows.schema).parquet(f"{workdir}/lines"), f"{workdir}/out", f"{workdir}/state")
    query.awaitTermination()
    found = KeyedSnapshotTable(spark, f"{workdir}/out", ["product_id"], jobs.POPULARITY_SCHEMA).current()
    assert sorted(map(tuple, found.collect())) == [("a", 2), ("b", 1)]
    assert all(any("rocksdb" in name for name in s.customMetrics) for s in query.lastProgress.stateOperators)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
