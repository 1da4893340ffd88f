"""Small made-up documents with the odd cases that every operator must handle."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, mix string, shard int"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Plain prose, near and exact copies, repeated rows, NULLs, empty and very long texts; clashing extra columns."""
    draw = random.Random(5)
    words = ["the", "of", "and", "river", "stone", "light", "house", "over", "green", "walks", "a", "in", "old", "tree"]
    rows = []
    for k in range(40):
        text = " ".join(draw.choice(words) + (str(draw.randrange(9)) if draw.random() < 0.2 else "") for _ in range(80))
        rows.append((k, text + ".", "en", f"s{k % 3}"))
    rows += [(100, rows[0][1], "en", "s0"), (101, rows[1][1] + " end", "en", None), (102, rows[1][1] + " fin", "en", "s1")]
    rows += [rows[2], rows[2], (None, rows[3][1], None, "s2"), (103, None, "en", "s0"), (104, "", None, None), (105, " \n\t", "en", "s1")]
    rows += [(106, "word " * 30_000, "en", "s0"), (107, "x" * 50_000, "en", "s1"), (108, "héllo ▁ wörld\n\n日本 😀  ", "xx", "s2")]
    return [(*r, len(r[1] or ""), 1, "own", 2) for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
