"""Similarity join of documents on their word n-grams: all pairs with a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands, and documents that agree on a band meet. The number
of bands follows from the wanted recall at the threshold. Equal texts are joined as one. In
every bucket the smallest text key leads; the texts that share a leader form a cell, and
inside a cell all pairs are verified on their full n-gram sets. Only link counts and
component labels leave a cell, never its pairs. Large cells are split into parts that meet
two at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.bitmap import bitmap, keep_marked
from orderlens.llm.components import connected_components
from orderlens.session import fresh_work_dir

SIGNED = "n_grams long, buckets array<long>"
VERIFIED = "key long, links long, linked_to long"
# N-grams that one task of a cell holds at most, by the average over its parts.
PART_GRAMS = 4_000_000


def choose_bands(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes that a pair at ``threshold`` needs to meet with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def gram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``n`` words; of all words together, if there are fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        total = _mixed(total + hashes[k : len(words) - n + 1 + k])
    return np.unique(total)


def bucket_keys(text: Column, n: int, bands: int, rows: int, seed: int = 7) -> Column:
    """The number of n-grams of a text and one bucket key per band; no buckets for a text without words."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        draws = np.random.default_rng(seed)
        factors = draws.integers(0, 2**63, size=(bands * rows, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        band_numbers = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            out = []
            for value in batch:
                grams = gram_set(value, n)
                if not len(grams):
                    out.append((0, None))
                    continue
                least = np.full(bands * rows, np.iinfo(np.uint64).max)
                for start in range(0, len(grams), 4096):
                    least = np.minimum(least, (factors * grams[start : start + 4096]).min(axis=1))
                keys = band_numbers
                for column in least.reshape(bands, rows).T:
                    keys = _mixed(keys + column)
                out.append((len(grams), keys.view(np.int64)))
            yield pd.DataFrame(out, columns=["n_grams", "buckets"])

    return F.pandas_udf(run, SIGNED)(text)


class OverlapCounter:
    """Sizes of the overlaps between one set and all others of a cell.

    Elements that most sets hold are counted through the sets that lack them, so a group of
    near copies costs as much as its differences.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        n = len(sets)
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(n), self.sizes)
        distinct, ids, freq = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = freq * 2 > n
        column = np.cumsum(common) - 1
        held = np.zeros((n, int(common.sum())), dtype=bool)
        inside = common[ids]
        held[owner[inside], column[ids[inside]]] = True
        lacking_owner, lacking = np.nonzero(~held)
        self.n_common, self.lacks = held.shape[1], np.bincount(lacking_owner, minlength=n)
        rare = ~inside & (freq[ids] > 1)
        owners = np.concatenate([lacking_owner, owner[rare]])
        elements = np.concatenate([lacking, held.shape[1] + ids[rare]])
        by_element = np.argsort(elements, kind="stable")
        self.holders = owners[by_element]
        self.counts = np.bincount(elements, minlength=held.shape[1] + len(distinct))
        self.first = np.cumsum(self.counts) - self.counts
        by_owner = np.argsort(owners, kind="stable")
        self.elements = elements[by_owner]
        self.ends = np.cumsum(np.bincount(owners, minlength=n))

    def overlaps(self, row: int) -> np.ndarray:
        """How many elements set ``row`` shares with each set."""
        own = self.elements[self.ends[row - 1] if row else 0 : self.ends[row]]
        lengths = self.counts[own]
        places = np.repeat(self.first[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(self.holders[places], minlength=len(self.sizes))
        return self.n_common - self.lacks[row] - self.lacks + both


def verify_cell(leader: int, cell: pd.DataFrame, threshold: float, across: bool | None = None) -> pd.DataFrame:
    """Links and component label of each text of a cell (columns key, part, copies, leaders, grams).

    With ``across``, only texts of different parts are compared; if it is not given, the cell
    is taken to be of as many parts as its texts. A pair that meets in several cells is counted in the one with the smallest leader.
    """
    cell = cell.drop_duplicates("key")
    keys, parts, copies = (cell[c].to_numpy() for c in ("key", "part", "copies"))
    counter = OverlapCounter(list(cell["grams"]))
    earlier: dict[int, np.ndarray] = {}
    for row, leaders in enumerate(cell["leaders"]):
        for other in leaders:
            if other < leader:
                earlier.setdefault(other, np.zeros(len(keys), dtype=bool))[row] = True
    if across is None:
        across = len(np.unique(parts)) > 1
    links, labels = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
    for row, leaders in enumerate(cell["leaders"]):
        shared = counter.overlaps(row)
        close = shared >= threshold * (counter.sizes[row] + counter.sizes - shared) - 1e-9
        close[row] = False
        if across:
            close &= parts != parts[row]
        if not close.any():
            continue
        joined = np.unique(np.append(labels[close], labels[row]))
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
        for other in leaders:
            if other < leader:
                close &= ~earlier[other]
        links[row] = copies[close].sum()
    out = pd.DataFrame({"key": keys, "links": links, "linked_to": keys[labels]})
    return out[(links > 0) | (out["linked_to"] != out["key"])]


def similar_documents(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999, rows: int = 6
) -> DataFrame:
    """(doc_id, key, class_id, class_key, n_links) for every row of ``docs``, which needs doc_id and text.

    ``n_links`` counts the other rows whose n-gram sets have at least the threshold
    similarity, equal texts included. Rows that links connect share ``class_id``, the
    smallest doc_id among them (NULL only if all are), and ``class_key``, the key of a text
    with that id. A text without words, NULL included, has no links and a class of its own.
    Texts are told apart by a 64-bit hash.
    """
    spark, folder = docs.sparkSession, fresh_work_dir(docs.sparkSession, "ngram_join")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    bands = choose_bands(threshold, recall, rows)
    signed = stored(
        docs.select("doc_id", F.xxhash64("text").alias("key"), bucket_keys(F.col("text"), n, bands, rows).alias("s")).select(
            "doc_id", "key", "s.*"
        ),
        "signed",
    )
    texts = signed.filter("n_grams > 0").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.max("n_grams").alias("n_grams"), F.first("buckets").alias("buckets")
    )
    texts = stored(texts, "texts")
    entries = texts.select("key", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.min("key").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    buckets = stored(buckets, "buckets")
    # Most buckets hold one text, and most texts meet no other: neither travels any further.
    met = keep_marked(entries, "bucket", bitmap(buckets, "bucket")).join(buckets, "bucket")
    led = met.groupBy("key").agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    members = stored(led.join(texts.drop("buckets"), "key"), "members")

    # Cells are settled on keys alone.
    cells = members.withColumn("leader", F.explode("leaders"))
    sizes = cells.groupBy("leader").agg(F.ceil(F.sum("n_grams") / PART_GRAMS).cast("int").alias("parts"))
    placed = cells.join(sizes, "leader").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "leader", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "key", "part", "copies", "leaders", "first_id"
    )
    # Texts travel as they are, which takes less room than their n-grams, and one of all copies is enough.
    texts_by_key = docs.select(F.xxhash64("text").alias("_key"), "doc_id", "text")
    chosen = (F.col("_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))

    def verify(group: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("key")
        cell["grams"] = [gram_set(text, n).view(np.int64) for text in cell.pop("text")]
        return verify_cell(int(group[0]), cell, threshold, across=group[1] != group[2])

    sent = keep_marked(texts_by_key, "_key", bitmap(members, "key")).join(meeting, chosen).drop("_key", "doc_id", "first_id")
    verified = stored(sent.groupBy("leader", "a", "b").applyInPandas(verify, VERIFIED), "verified")
    links = verified.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select("key", "linked_to")).withColumnRenamed("node", "key")
    summary = texts.join(links, "key", "left").join(classes, "key", "left").select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "key").alias("component"),
        "first_id",
    )
    first = F.min(F.struct(F.col("first_id").isNull().alias("unknown"), "first_id", "key")).alias("first")
    heads = summary.groupBy("component").agg(first)
    summary = summary.join(heads, "component").select(
        "key", "n_links", F.col("first.first_id").alias("class_id"), F.col("first.key").alias("class_key")
    )
    return signed.filter("n_grams > 0").select("doc_id", "key").join(summary, "key").select(
        "doc_id", "key", "class_id", "class_key", "n_links"
    ).union(
        signed.filter("n_grams = 0").select("doc_id", "key", F.col("doc_id"), F.col("key"), F.lit(0).cast("long"))
    )


def drop_similar(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with one row of each class of similar documents: the one with the smallest doc_id.

    Texts without words are all kept.
    """
    found = similar_documents(docs, **options)
    heads = found.filter(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("class_key")))
    heads = heads.select(F.col("key").alias("_key"), F.col("doc_id").alias("_id")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    kept = keyed.join(heads, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    once = kept.filter(has_words).dropDuplicates(["_text_key", "doc_id"])
    return once.union(kept.filter(~has_words)).drop("_text_key")
