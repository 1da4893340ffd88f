"""Finds the words of documents that also stand in a benchmark, in shared runs of ten words or more.

Winnowing keeps a few fingerprints of a text: of every window of words the smallest hash of its
short word runs. Two texts that share a window share its fingerprint, so no shared run of a
window's length is missed. Fingerprints of the benchmark become a bitmap of fixed size that
drops nearly all fingerprints of the documents where they are read. Those that pass are extended
to the windows that they stand for, and only these are joined with the benchmark's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.functions.bitmap import bitmap, keep_marked
from orderlens.llm.words import lower_ascii, split_words
from orderlens.session import fresh_work_dir

NOT_IN_WORDS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WINDOW_KEY = ["length", "print", "content"]


def words_of(text: Column) -> Column:
    """Words of letters and digits, with A-Z as a-z and every character outside ASCII as a letter."""
    return split_words(lower_ascii(text), NOT_IN_WORDS)


def open_windows(texts: DataFrame, lengths: Column, window: int, gram: int) -> DataFrame:
    """``texts`` with a row (length, start, print) for every run of each of ``lengths`` in its array ``words``.

    The fingerprint ``print`` of a run of ``window`` words is the smallest hash of its runs of
    ``gram`` words; a shorter run is its own fingerprint. ``start`` counts from 1; every text
    also has rows with start 0.
    """
    by_length = texts.withColumn("length", F.explode(lengths))
    last = F.greatest(F.size("words") - F.col("length") + 1, F.lit(0))
    placed = by_length.withColumn("start", F.explode(F.sequence(F.lit(0), last)))
    hashed = placed.select("*", *[F.xxhash64(F.get("words", F.col("start") - 1 + k)).alias(f"_{k}") for k in range(window)])
    grams = [F.xxhash64(*[f"_{at + k}" for k in range(gram)]) for at in range(window - gram + 1)]
    fingerprint = F.when(F.col("length") == window, F.least(*grams)).otherwise(content())
    return hashed.select(*placed.columns, F.when(F.col("start") > 0, fingerprint).alias("print"))


def content() -> Column:
    """Hash of all words of a window."""
    return F.xxhash64(F.slice("words", F.greatest("start", F.lit(1)), F.col("length")))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every row of ``docs``, which needs doc_id and text.

    A word is hit if it lies in a run of ``window`` words that an item (item_id, text) holds
    too, or in a whole item of fewer words. ``item_ids`` are the items with such runs, as
    sorted distinct strings; an item without an id counts only in ``n_hit``. A NULL text has
    no words. Repeated rows give repeated results.
    """
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "contamination")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # A shorter item is one window.
    worded = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    opened = open_windows(worded, F.array(F.least(F.size("words"), F.lit(window))), window, gram)
    known = stored(opened.where("start > 0").select("item_id", "length", "print", content().alias("content")).distinct(), "known")
    short = [row.length for row in known.where(F.col("length") < window).select("length").distinct().collect()]

    # One row with start 0 stands for the document itself, whatever it shares.
    doc = F.struct("doc_id", F.xxhash64("text").alias("text"))
    opened = open_windows(
        docs.select(doc.alias("doc"), words_of(F.col("text")).alias("words")), F.array(*map(F.lit, [window, *sorted(short)])), window, gram
    )
    passed = keep_marked(opened, "print", bitmap(known, "print"), or_else=(F.col("start") == 0) & (F.col("length") == window))
    found = stored(
        passed.select("doc", "start", "length", "print", content().alias("content"), F.size("words").cast("long").alias("n_words")), "found"
    )

    # Windows of the same items share a set, so a long shared passage names its items once.
    sets = known.groupBy(*WINDOW_KEY).agg(
        F.xxhash64(F.count("item_id"), F.bit_xor(F.xxhash64("item_id")), F.bit_xor(F.xxhash64("item_id", F.lit(1)))).alias("item_set")
    )
    sets = stored(sets, "sets")
    heads = sets.groupBy("item_set").agg(F.min(F.struct(*WINDOW_KEY)).alias("w")).select("item_set", "w.*")
    members = stored(heads.join(known, WINDOW_KEY).select("item_set", F.col("item_id").cast("string").alias("item_id")), "members")

    hits = found.where("start > 0").join(sets, WINDOW_KEY)
    stretch = hits.select("doc", "start", (F.col("start") + F.col("length")).alias("end"))
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    n_hit = stretch.select("doc", covered.alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))
    named = hits.select("doc", "item_set").distinct().join(members, "item_set")
    item_ids = named.groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return (
        found.where("start = 0")
        .select("doc", "n_words")
        .join(n_hit, "doc", "left")
        .join(item_ids, "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
