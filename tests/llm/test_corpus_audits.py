"""Filter orders, benchmark overlaps and spelling variants against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.decontamination import find_contamination
from orderlens.llm.filter_audit import audit_filters, count_failures, removal_intervals
from orderlens.llm.spelling import count_words, last_forms, one_edit_pairs, spelling_forms


def test_intervals_cover_every_order_once():
    orders = list(permutations(range(4)))
    for mask in range(16):
        steps = np.zeros((4, len(orders)), dtype=int)
        for step, start, end in removal_intervals(mask, 4):
            steps[step, start:end] += 1
        for rank, order in enumerate(orders):
            want = next((k for k, number in enumerate(order) if mask >> number & 1), None)
            assert steps[:, rank].tolist() == [int(k == want) for k in range(4)]


def failures(rows):
    """The filters that each (doc_id, text, lang) row fails, read plainly."""
    out, seen = [], set()
    for doc_id, text, lang, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        out.append((doc_id, lang or "", {k for k, v in failed.items() if v}))
    return out


def test_filter_orders_equal_applying_them(spark, odd_docs, odd_rows):
    draw = random.Random(3)
    marks = [(k, draw.randrange(2), draw.randrange(2)) for k in range(0, 120, 2)] + [(0, None, None), (None, 1, 1)]
    extra = [(200 + k, " ".join(f"w{draw.randrange(900)}" for _ in range(260)) + draw.choice(["", " #", " A" * 60]), "en") for k in range(12)]
    extra.append((300, extra[0][1], "de"))
    docs = odd_docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string, lang string"), allowMissingColumns=True)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int").withColumn("text", F.lit("clashes"))
    got = {
        (r["part"], r["filter_order"], r["step"]): r[3:] for r in audit_filters(count_failures(docs, labels)).collect()
    }
    judged = failures([*odd_rows, *extra])
    good = {i for i, quality, _ in marks if quality == 1 and i is not None}
    toxic = {i for i, _, tox in marks if tox == 1 and i is not None}
    parts = {part for _, part, _ in judged}
    assert len(got) == 600 * len(parts)
    for part in parts:
        shapley = Counter()
        want = {}
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[1] == part]
            for step, name in enumerate(order, 1):
                gone = [j for j in left if name in j[2]]
                left = [j for j in left if name not in j[2]]
                shapley[name] += len(gone)
                fails = [j for j in judged if j[1] == part and name in j[2]]
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(fails) - len(gone), sum(j[2] == {name} for j in fails),
                    sum(j[0] in good for j in gone), sum(j[0] in toxic for j in gone),
                )
        for key, counts in want.items():
            assert tuple(got[key]) == (*counts, shapley[key[1][key[2] - 1]]), key


def test_filter_audit_of_no_documents(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(count_failures(no_docs, labels)).count() == 0


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def overlaps(text, items):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        wanted = words_of(item)
        length = min(10, len(wanted))
        runs = {tuple(wanted[k : k + length]) for k in range(len(wanted) - length + 1)} if wanted else set()
        places = [k for k in range(len(words) - length + 1) if tuple(words[k : k + length]) in runs]
        for k in places:
            hit.update(range(k, k + length))
        if places and item_id is not None:
            ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("seed", [1, 2])
def test_contamination_equals_brute_force(spark, odd_docs, odd_rows, seed):
    draw = random.Random(seed)

    def prose(n, vocabulary=6):
        return " ".join(draw.choice(["Ab", "ab", "É", "é", "c3", "日本", "d"][:vocabulary]) for _ in range(n))

    items = [(k, prose(draw.randrange(8, 40), 7)) for k in range(12)]
    items += [(20, "ab, É"), (21, "river"), (22, None), (23, "--"), (None, prose(12)), (24, items[0][1]), (25, "word " * 40)]
    docs = []
    for k in range(60):
        item = words_of(draw.choice(items)[1])
        at = draw.randrange(max(1, len(item) - 9))
        docs.append((500 + k, f"{prose(draw.randrange(12), 3)} {'; '.join(item[at : at + draw.randrange(6, 16)])}\n{prose(15)}"))
    both = odd_docs.unionByName(spark.createDataFrame(docs, "doc_id long, text string"), allowMissingColumns=True)
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("length", F.lit(1))
    got = Counter((r[0], r[1], r[2], tuple(r[3])) for r in find_contamination(both, benchmark).collect())
    want = Counter()
    for doc_id, text, *_ in [*odd_rows, *docs]:
        n_words, n_hit, ids = overlaps(text, items)
        want[doc_id, n_words, n_hit, tuple(ids)] += 1
    assert got == want


def test_contamination_with_empty_tables(spark, odd_docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(no_docs, odd_docs.selectExpr("doc_id item_id", "text")).count() == 0
    assert find_contamination(odd_docs, nothing).agg(F.sum("n_hit"), F.count("*")).first() == (0, odd_docs.count())


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


@pytest.mark.parametrize("shared", [0, 1, 3])
def test_one_edit_pairs_equal_brute_force(shared):
    draw = random.Random(shared)
    words = sorted({"aab"[:shared] + "".join(draw.choice("abé") for _ in range(draw.randrange(1, 6))) for _ in range(200)})
    found = Counter(zip(*(part.tolist() for part in one_edit_pairs(words, shared)), strict=True))
    assert found == Counter((i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b))


def test_spelling_forms_equal_brute_force(spark):
    draw = random.Random(4)
    base = ["".join(draw.choice("abcdeü") for _ in range(draw.randrange(1, 14))) for _ in range(60)]
    counts = {word: draw.choice([1, 30, 400, 9000]) for word in base}
    for word in base:
        for _ in range(6):
            at = draw.randrange(len(word))
            variant = word[:at] + draw.choice(["", "x", word[at] * 2]) + word[at + 1 :]
            counts.setdefault(variant, draw.choice([1, 2, 3, 40]))
    counts["y" * 3000] = 5
    counts["y" * 2999] = 50
    counts.pop("", None)
    rows = [*counts.items(), ("", 4), (None, 2)]
    got = {r["word"]: r for r in spelling_forms(spark.createDataFrame(rows, "word string, n long").withColumn("near", F.lit(1))).collect()}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= 10 * counts[w] else None for w, v in near.items()}
    assert got.keys() == counts.keys()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        want = (word, form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None)
        assert tuple(got[word]) == want


def test_long_chains_and_empty_vocabularies(spark):
    chain = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(21)], "word string, form string")
    assert {r["root"] for r in last_forms(chain).collect()} == {"w21"}
    words = spark.createDataFrame([("short",), ("lengthy",), ("lengthy",), (None,), ("lonesome",)], "word string")
    assert [tuple(r) for r in count_words(words).collect()] == [("lengthy", 2)]
    assert spelling_forms(count_words(words.limit(0))).count() == 0
