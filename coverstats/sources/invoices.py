"""Loading raw comma-separated invoice files into typed invoice rows.

Each input row is one physical line (``file_name, line_no, line``). One trailing carriage
return is removed. Empty lines and header lines (first field ``invoice_no``) give nothing.
The rest is split on every comma, with no quoting. A line is good when it has exactly eight
fields, the quantity (field 4) is an integer after trimming spaces, the invoice date
(field 5) is a time ``yyyy-MM-dd HH:mm:ss`` and the unit price (field 6) a decimal number.
Other lines are rejected with the first reason they fail, in that order. A description
with a comma gives nine fields and is rejected, not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstats.functions.ids import trim_spaces

INVOICE_FIELDS = (
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
HEADER_FIRST_FIELD = "invoice_no"
_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _parse_time(text: Column) -> Column:
    def grp(i: int) -> Column:
        return F.regexp_extract(text, _TIME, i).cast("int")

    return F.when(
        text.rlike(_TIME),
        F.try_make_timestamp_ntz(grp(1), grp(2), grp(3), grp(4), grp(5), grp(6)),
    )


def classify_invoice_lines(files: DataFrame) -> DataFrame:
    """Every non-empty, non-header line with its parsed fields and ``reason`` (NULL when good).

    Copies of a line (same ``file_name`` and ``line_no``) are removed first.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    lines = files.dropDuplicates(["file_name", "line_no"]).withColumn("_body", body)
    lines = lines.withColumn("_parts", F.split(F.col("_body"), ",", -1))
    lines = lines.where((F.col("_body") != "") & (_field(F.col("_parts"), 0) != F.lit(HEADER_FIRST_FIELD)))
    p = F.col("_parts")
    qty_text = trim_spaces(_field(p, 3))
    quantity = F.when(qty_text.rlike(_INT), qty_text.try_cast("int"))
    invoice_date = _parse_time(_field(p, 4))
    price_text = _field(p, 5)
    unit_price = F.when(price_text.rlike(_DECIMAL), price_text.try_cast("double"))
    reason = (
        F.when(F.size(p) != 8, F.lit("field_count"))
        .when(quantity.isNull(), F.lit("quantity"))
        .when(invoice_date.isNull(), F.lit("invoice_date"))
        .when(unit_price.isNull(), F.lit("unit_price"))
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        _field(p, 0).alias("transaction_id"),
        _field(p, 1).alias("product_id"),
        _field(p, 2).alias("description"),
        quantity.alias("quantity"),
        invoice_date.alias("invoice_date"),
        unit_price.alias("unit_price"),
        _field(p, 6).alias("customer_id"),
        _field(p, 7).alias("country"),
        reason.alias("reason"),
    )
