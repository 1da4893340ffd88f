"""A bitmap of 64-bit keys that drops rows without a partner before they are shuffled to a join.

It has a fixed size, so it can go to every task however large the tables are. Keys that share
a bit pass without need, which the join then settles; no key of the table is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2,048 rows of 512 numbers of 64 bits: 8 MB in all. The number of bits must stay a power of two.
ROWS, NUMBERS = 2048, 512


def _place(key: str) -> tuple[Column, Column, Column]:
    """Row, number and bit of a key.

    A hash is never NULL, and neither is its row found with a mask. With a remainder, which Spark
    holds to be nullable, the join on the row would add a check for NULL below the bitmap, and
    Spark would compute the bitmap's table twice if the same plan uses it elsewhere.
    """
    bit = F.col(key).bitwiseAND(F.lit(ROWS * NUMBERS * 64 - 1))
    return F.shiftright(bit, 15).cast("int"), (F.shiftright(bit, 6) % NUMBERS).cast("int"), (bit % 64).cast("int")


def bitmap(table: DataFrame, key: str) -> DataFrame:
    """(_row, _bits) with the bit of every ``key`` of ``table`` set."""
    row, number, bit = _place(key)
    placed = table.select(row.alias("_row"), number.alias("number"), bit.alias("bit"))
    numbers = placed.groupBy("_row", "number").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    filled = F.array(F.map_from_entries(F.array_agg(F.struct("number", "bits"))))
    zero = F.lit(0).cast("long")
    dense = F.transform(
        filled,
        lambda known: F.transform(F.sequence(F.lit(0), F.lit(NUMBERS - 1)), lambda k: F.coalesce(F.try_element_at(known, k), zero)),
    )
    return numbers.groupBy("_row").agg(dense[0].alias("_bits"))


def _looked_up(rows: DataFrame, key: str, marks: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` with the numbers of ``marks`` beside them, and whether the bit of ``key`` is set."""
    row, number, bit = _place(key)
    marked = F.getbit(F.get("_bits", number), bit) == 1
    return rows.withColumn("_row", row).join(F.broadcast(marks), "_row", "left"), marked


def keep_marked(rows: DataFrame, key: str, marks: DataFrame, or_else: Column | None = None) -> DataFrame:
    """The rows whose ``key`` has its bit set in ``marks``, and those for which ``or_else`` holds."""
    known, marked = _looked_up(rows, key, marks)
    return known.where(marked if or_else is None else marked | or_else).select(*rows.columns)


def split_by_partner(rows: DataFrame, others: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may occur in ``others``, and those whose ``column`` surely doesn't.

    NULL occurs nowhere. Only the first part needs a join with ``others``, so the second is never shuffled.
    """
    hashed = F.xxhash64(column).alias("_key")
    marks = bitmap(others.where(F.col(column).isNotNull()).select(hashed), "_key")
    known, marked = _looked_up(rows.select("*", hashed), "_key", marks)
    marked = F.coalesce(marked, F.lit(False)) & F.col(column).isNotNull()
    return known.where(marked).select(*rows.columns), known.where(~marked).select(*rows.columns)
