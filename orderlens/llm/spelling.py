"""Groups spelling variants: words of a vocabulary that are one edit apart, and the common form of each rare one.

The edit distances of one word to a sorted list need no fresh matrix for every entry: entries
with a common prefix share the rows of that prefix. The search therefore walks down the shared
prefixes of the sorted list, computes each row once per prefix, keeps only the three cells
that one edit can reach, and skips the whole range of words below a prefix that is already
more than one edit away.

Words one edit apart agree in their first or in their second half. So the list is cut into
pieces of equal halves and nearly equal lengths, once read forwards and once backwards, and
each piece is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import fresh_work_dir

NEAR = "word string, n_near long, near_n long, near string"
# Words whose rows are computed together; bounds the memory of the search.
QUERIES_AT_ONCE = 50_000


def one_edit_pairs(words: list[str], shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all words one edit apart within each run of equal first ``shared`` characters.

    ``words`` are distinct and sorted, and no shorter than ``shared``. Every pair comes in both directions.
    """
    lengths = np.array([len(word) for word in words])
    width = int(lengths.max()) + 2
    letters = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    # Length of the prefix that each word shares with the one before it.
    common = np.append(-1, (letters[1:] != letters[:-1]).argmax(axis=1))

    def nodes(depth: int) -> tuple[np.ndarray, np.ndarray]:
        """First positions of the ranges that share ``depth`` characters, and the range of each word."""
        opens = common < depth
        return np.append(np.flatnonzero(opens), len(words)), np.cumsum(opens) - 1

    firsts, range_of = nodes(shared)
    found = []
    for at in range(0, len(words), QUERIES_AT_ONCE):
        query = np.arange(at, min(at + QUERIES_AT_ONCE, len(words)))
        start, end = firsts[range_of[query]], firsts[range_of[query] + 1]
        # Distances of the prefix to the word's first depth - 1, depth and depth + 1 characters.
        row = np.tile(np.array([1 if shared else 9, 0, 1]), (len(query), 1))
        depth = shared
        while len(query):
            gap = lengths[query] - depth
            ends_here = (lengths[start] == depth) & (np.abs(gap) <= 1)
            near = ends_here & (row[np.arange(len(query)), np.clip(gap, -1, 1) + 1] == 1)
            found.append((query[near], start[near]))
            below, range_below = nodes(depth + 1)
            first_child = range_below[start]
            n_children = range_below[end - 1] - first_child + 1
            parent = np.repeat(np.arange(len(query)), n_children)
            child = first_child[parent] + np.arange(len(parent)) - np.repeat(np.cumsum(n_children) - n_children, n_children)
            letter = letters[below[child], depth]
            parent, child, letter = parent[letter > 0], child[letter > 0], letter[letter > 0]
            query, old = query[parent], row[parent]
            differs = [letters[query, np.minimum(depth + k, width - 1)] != letter for k in (-1, 0, 1)]
            left = np.minimum(old[:, 1] + 1, old[:, 0] + differs[0])
            middle = np.minimum(np.minimum(left, old[:, 2]) + 1, old[:, 1] + differs[1])
            right = np.minimum(middle + 1, old[:, 2] + differs[2])
            row = np.stack([left, middle, right], axis=1)
            alive = row.min(axis=1) <= 1
            query, row, start, end = query[alive], row[alive], below[child[alive]], below[child[alive] + 1]
            depth += 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _near_in_piece(piece: pd.DataFrame) -> pd.DataFrame:
    """Near words of each word, counted, with the commonest; all rows have one reading direction and ``short`` length."""
    backwards, short = bool(piece["backwards"].iat[0]), int(piece["short"].iat[0])
    read, n = piece["read"].tolist(), piece["n"].to_numpy()
    half = short - short // 2 if backwards else short // 2
    one, other = one_edit_pairs(read, half)
    words = np.array([word[::-1] for word in read] if backwards else read, dtype=object)
    lengths = np.array([len(word) for word in read])
    keep = np.minimum(lengths[one], lengths[other]) == short
    if backwards:
        # Pairs that agree in their first half are found forwards.
        heads = np.array([word[: short // 2] for word in words], dtype=object)
        keep &= heads[one] != heads[other]
    pairs = pd.DataFrame({"word": words[one[keep]], "near_n": n[other[keep]], "near": words[other[keep]]})
    pairs = pairs.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    best = pairs.drop_duplicates("word")
    return best.assign(n_near=best["word"].map(pairs["word"].value_counts()))[["word", "n_near", "near_n", "near"]]


def _search_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Searches sorted rows (backwards, short, half, read, n) piece by piece, holding back the last half until it is complete."""
    held, last = [], None

    def searched() -> Iterator[pd.DataFrame]:
        whole = pd.concat(held)
        whole = whole[whole.duplicated(["backwards", "short", "half"], keep=False)]
        for _, piece in whole.groupby(["backwards", "short"], sort=False):
            yield _near_in_piece(piece)

    for batch in batches:
        if batch.empty:
            continue
        keys = list(zip(batch["backwards"], batch["short"], batch["half"], strict=True))
        if keys[-1] != last:
            complete = keys.index(keys[-1])
            held.append(batch.iloc[:complete])
            yield from searched()
            held, last, batch = [], keys[-1], batch.iloc[complete:]
        held.append(batch)
    if held:
        yield from searched()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for every word that has near words: how many, and the commonest with its count.

    ``vocabulary`` needs distinct non-empty words and their counts n. Of equally common near words the
    smallest in code-point order counts.
    """
    length = F.char_length("word")
    roles = vocabulary.withColumn("short", F.explode(F.array(length, length - 1)))
    roles = roles.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    read = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    lower_half = F.floor(F.col("short") / 2)
    half = F.when(F.col("backwards"), F.col("short") - lower_half).otherwise(lower_half).cast("int")
    cut = roles.select("backwards", "short", F.substring(read, F.lit(1), half).alias("half"), read.alias("read"), "n")
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["backwards", "short", "read"]
    found = cut.repartition(tasks, "backwards", "short", "half").sortWithinPartitions(*order).mapInPandas(_search_sorted, NEAR)
    commonest = F.min(F.struct(-F.col("near_n"), "near"))["near"]
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("near_n").alias("near_n"), commonest.alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain that begins at each word of ``forms`` (word, form), which has no cycles.

    Every pass doubles the length of the chains followed and is stored before the next one.
    """
    spark, folder, passes = forms.sparkSession, fresh_work_dir(forms.sparkSession, "last_forms"), 0
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots.write.parquet(f"{folder}/{passes}")
        roots = spark.read.parquet(f"{folder}/{passes}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not roots.join(onward, "root", "left_semi").take(1):
            return roots
        roots, passes = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), passes + 1


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of all words of at least ``min_length`` code points that occur ``min_count`` times or more."""
    long_words = words.where(F.char_length("word") >= min_length)
    return long_words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def spelling_forms(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``vocabulary`` (distinct words with their counts n).

    Two words are near if one inserted, deleted or replaced character turns one into the other.
    ``form`` is the commonest near word, if it is at least ``ratio`` times as common as the
    word, else NULL; ``root`` is where the chain of forms ends, the word itself if it has none.
    NULL and empty words are left out.
    """
    spark, folder = vocabulary.sparkSession, fresh_work_dir(vocabulary.sparkSession, "spelling_forms")
    vocabulary.select("word", "n").where("word != ''").write.parquet(f"{folder}/vocabulary")
    words = spark.read.parquet(f"{folder}/vocabulary")
    common = F.col("near_n") >= ratio * F.col("n")
    words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("near")).alias("form"),
        F.when(common, F.col("near_n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    judged = spark.read.parquet(f"{folder}/forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
