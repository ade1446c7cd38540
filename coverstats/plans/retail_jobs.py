"""Retail jobs: each reads ``invoice_lines`` from a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverstats.operators import retail
from coverstats.session import read_table

INVOICES = "invoice_lines"


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INVOICES)


def purchases_by_country(spark: SparkSession, tables_dir: str, country: str = "Germany") -> DataFrame:
    """Invoice lines that are purchases of one country (``'all'`` for every country)."""
    return retail.purchases(_invoices(spark, tables_dir), country)


def product_customer_pairs(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Distinct (product, customer) pairs among purchases with a readable customer."""
    return retail.product_customer_pairs(_invoices(spark, tables_dir), country)


def product_popularity(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Distinct customers per product."""
    return retail.product_popularity(_invoices(spark, tables_dir), country)


def product_popularity_salted(
    spark: SparkSession, tables_dir: str, country: str = "all", partitions: int = 8
) -> DataFrame:
    """Distinct customers per product, counted through ``partitions`` hashed buckets."""
    return retail.product_popularity(_invoices(spark, tables_dir), country, "salted", partitions)


def products_sorted(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Every product with its popularity, ranked by product id."""
    return retail.products_sorted(retail.product_popularity(_invoices(spark, tables_dir), country))


def top_products(spark: SparkSession, tables_dir: str, country: str = "all", h: int = 5) -> DataFrame:
    """The ``h`` most popular products."""
    if h < 1:
        raise ValueError("H must be >= 1")
    return retail.top_products(retail.product_popularity(_invoices(spark, tables_dir), country), h)


def transaction_summary(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Row count and distinct pair count."""
    return retail.transaction_summary(_invoices(spark, tables_dir), country)


def transaction_summary_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, purchases and distinct pairs per country."""
    return retail.transaction_summary_by_country(_invoices(spark, tables_dir))


def popularity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per (country, product)."""
    return retail.popularity_by_country(_invoices(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """The ``h`` most popular products of every country."""
    return retail.top_products_by_country(_invoices(spark, tables_dir), h)


def monthly_product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per (invoice month, product)."""
    return retail.monthly_product_popularity(_invoices(spark, tables_dir))


def customer_id_check(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Purchases with an unreadable customer id, counted per raw value."""
    return retail.unreadable_customers(_invoices(spark, tables_dir), country)


def customers_in_several_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose lines name two or more countries."""
    return retail.customers_in_several_countries(_invoices(spark, tables_dir))


def approx_product_popularity(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Estimated distinct customers per product with fixed-size sketches."""
    return retail.approx_product_popularity(_invoices(spark, tables_dir), country)


def products_bought_together(spark: SparkSession, tables_dir: str, min_baskets: int = 10) -> DataFrame:
    """Pairs of products found on at least ``min_baskets`` invoices, with their lift."""
    return retail.products_bought_together(_invoices(spark, tables_dir), min_baskets)
