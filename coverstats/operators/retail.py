"""Product popularity over invoice lines: how many distinct customers bought each product.

A purchase is an invoice line with quantity > 0, optionally of one country (compared exactly;
the literal ``'all'`` keeps every country). Returns are dropped, not netted, so a purchase that
was later returned still counts. The customer is the customer number read as a 64-bit integer
(``'007'`` equals ``'7'``); purchases whose number cannot be read are set aside. Product ids
compare as text in byte order.

Every counting strategy gives the same table; they differ only in how partial counts are
grouped. The default relies on Spark's partial aggregation: the duplicate-removal shuffle is
keyed on (product, customer), so a product that holds a large share of all rows is spread
over many tasks, and the per-product count is combined map-side before its own shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstats.functions.ids import customer_key
from coverstats.operators.ranking import rank_by, top_n, top_n_per_group

ALL_COUNTRIES = "all"
STRATEGIES = ("direct", "salted", "partition")


def purchase_condition(country: str = ALL_COUNTRIES) -> Column:
    """Quantity above zero and, unless ``country == 'all'``, that exact country."""
    cond = F.col("quantity") > 0
    if country != ALL_COUNTRIES:
        cond = cond & (F.col("country") == F.lit(country))
    return cond


def purchases(invoices: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Invoice lines that are purchases, with every column unchanged and repeats kept."""
    return invoices.where(purchase_condition(country))


def customer_purchases(invoices: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Purchases with a readable customer: ``product_id``, ``customer`` (BIGINT) and the rest."""
    return (
        purchases(invoices, country)
        .withColumn("customer", customer_key("customer_id"))
        .where(F.col("customer").isNotNull())
    )


def unreadable_customers(invoices: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Purchases whose customer number cannot be read, counted per raw value.

    Rows that are not purchases of the country are never checked. NULL and ``''`` are two
    separate values. Columns: ``customer_id`` (as stored), ``n_rows``.
    """
    return (
        purchases(invoices, country)
        .where(customer_key("customer_id").isNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def product_customer_pairs(invoices: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct (product_id, customer_id BIGINT) pairs among the kept purchases."""
    return (
        customer_purchases(invoices, country)
        .select("product_id", F.col("customer").alias("customer_id"))
        .distinct()
    )


def salt(c: Column, buckets: int) -> Column:
    """A bucket in [0, buckets) from a hash of row content, stable when a task is retried."""
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def popularity_from_pairs(pairs: DataFrame, strategy: str = "direct", partitions: int = 8) -> DataFrame:
    """Count distinct pairs per product. ``pairs`` has one row per (product_id, customer_id).

    - ``direct``: one grouped count (partial then final aggregation).
    - ``salted``: count per (bucket, product) with the bucket hashed from the customer, then sum
      the bucket counts; no task sees more than its share of one product.
    - ``partition``: count per (input partition group, product), then sum.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if partitions < 1:
        raise ValueError("partitions must be >= 1")
    if strategy == "direct":
        return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
    if strategy == "salted":
        bucket = salt(F.col("customer_id"), partitions)
    else:
        bucket = F.pmod(F.spark_partition_id(), F.lit(partitions))
    partial = pairs.groupBy(bucket.alias("_bucket"), "product_id").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy("product_id").agg(F.sum("_n").cast("bigint").alias("popularity"))


def product_popularity(
    invoices: DataFrame,
    country: str = ALL_COUNTRIES,
    strategy: str = "direct",
    partitions: int = 8,
) -> DataFrame:
    """One row per product with a kept purchase: ``product_id``, ``popularity`` (BIGINT)."""
    return popularity_from_pairs(product_customer_pairs(invoices, country), strategy, partitions)


def products_sorted(popularity: DataFrame) -> DataFrame:
    """Every product with its popularity, ``rank`` from 1 by product_id in byte order."""
    return rank_by(popularity, [F.col("product_id").asc()]).select("product_id", "popularity", "rank")


def top_products(popularity: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular products, ties to the smaller product_id; ``h = 0`` lists all by id."""
    if h < 0:
        raise ValueError("H must be >= 0")
    if h == 0:
        return products_sorted(popularity)
    order = [F.col("popularity").desc(), F.col("product_id").asc()]
    return top_n(popularity, h, order).select("product_id", "popularity", "rank")


def popularity_by(invoices: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Distinct customers per (key, product) over purchases of every country."""
    pairs = (
        customer_purchases(invoices)
        .select(key.alias(key_name), "product_id", "customer")
        .distinct()
    )
    return pairs.groupBy(key_name, "product_id").agg(F.count(F.lit(1)).alias("popularity"))


def popularity_by_country(invoices: DataFrame) -> DataFrame:
    """``country, product_id, popularity`` with countries taken exactly as written."""
    return popularity_by(invoices, F.col("country"), "country")


def monthly_product_popularity(invoices: DataFrame) -> DataFrame:
    """``month`` (first day, DATE), ``product_id``, ``popularity`` by invoice month."""
    month = F.trunc(F.to_date("invoice_date"), "month")
    return popularity_by(invoices, month, "month")


def top_products_by_country(invoices: DataFrame, h: int = 5) -> DataFrame:
    """The ``h`` most popular products within each country: ``country, rank, product_id, popularity``."""
    pop = popularity_by_country(invoices)
    order = [F.col("popularity").desc(), F.col("product_id").asc()]
    return top_n_per_group(pop, ["country"], h, order).select("country", "rank", "product_id", "popularity")


def transaction_summary(invoices: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row: ``country``, ``n_rows`` before any filter, ``n_pairs`` distinct pairs kept.

    Both counts come from one scan: the pair count is a filtered distinct count.
    """
    cust = customer_key("customer_id")
    kept = purchase_condition(country) & cust.isNotNull()
    return invoices.agg(
        F.lit(country).alias("country"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(kept, F.col("product_id")), F.when(kept, cust)).alias("n_pairs"),
    )


def transaction_summary_by_country(invoices: DataFrame) -> DataFrame:
    """Per country as written: ``n_rows``, ``n_purchases`` (any customer) and ``n_pairs``."""
    cust = customer_key("customer_id")
    is_purchase = F.col("quantity") > 0
    kept = is_purchase & cust.isNotNull()
    return invoices.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_purchase, F.lit(1))).alias("n_purchases"),
        F.count_distinct(F.when(kept, F.col("product_id")), F.when(kept, cust)).alias("n_pairs"),
    )


def customers_in_several_countries(invoices: DataFrame) -> DataFrame:
    """Customers whose lines (any quantity) name two or more countries, listed in byte order."""
    per_customer = (
        invoices.select(customer_key("customer_id").alias("customer_id"), "country")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list("country")).alias("countries"))
    )
    return (
        per_customer.select("customer_id", F.size("countries").cast("bigint").alias("n_countries"), "countries")
        .where(F.col("n_countries") >= 2)
    )


def approx_product_popularity(invoices: DataFrame, country: str = ALL_COUNTRIES, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per product with HyperLogLog sketches (DataSketches).

    Each product keeps one sketch of at most 2**``lg_config_k`` registers, merged map-side, so
    memory does not grow with the number of customers. Small sets stay in the sketch's exact
    coupon mode, so few-customer products are counted (almost) exactly; large ones have a
    relative standard error of about 1.04 / sqrt(2**lg_config_k).
    """
    kept = customer_purchases(invoices, country)
    est = F.hll_sketch_estimate(F.hll_sketch_agg("customer", lg_config_k))
    return kept.groupBy("product_id").agg(F.greatest(est, F.lit(1)).cast("bigint").alias("popularity"))


def products_bought_together(invoices: DataFrame, min_baskets: int = 10) -> DataFrame:
    """``product_a, product_b, n_both, n_a, n_b, lift``: products that share many baskets.

    A basket is the set of products bought on one invoice. A pair is kept if at least
    ``min_baskets`` baskets hold both products, and named once, smaller id first. ``lift`` says how
    much oftener they meet than if they were bought independently. Products in fewer baskets
    than that are dropped before pairs are formed, since none of their pairs can be kept.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be >= 1")
    items = purchases(invoices).select("transaction_id", "product_id").distinct()
    baskets = items.agg(F.count_distinct("transaction_id").alias("baskets"))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    frequent = items.join(sold, "product_id", "left_semi")
    a = frequent.withColumnRenamed("product_id", "product_a")
    b = frequent.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "transaction_id").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_baskets)
    pairs = pairs.join(sold.toDF("product_a", "n_a"), "product_a").join(sold.toDF("product_b", "n_b"), "product_b")
    # The number of baskets is a single row.
    lift = F.col("n_both").cast("double") * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(F.broadcast(baskets)).select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))
