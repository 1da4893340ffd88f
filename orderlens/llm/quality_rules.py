"""Quality rules for documents: plain text measures, then divergence from a language's usual profile.

Ordinary prose of one language shares two profiles: how its characters spread over
letters, spaces and punctuation, and how often its commonest short words appear. Word
lists, tables, shouted text and symbol noise miss both. Profiles of every language are
counted over the whole corpus: every document has a vote on the usual share of each kind of
character, and the median holds as long as most are ordinary. A document is dropped when its Jensen-Shannon distances to
the nearest language are over their limits. Both comparisons are skipped for texts too short to
have a profile of their own.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WORD_SPACES = " \t\n\v\f\r"
WINDOW = 8

# Character classes of a profile, by position.
LOWER, UPPER, OTHER_LETTER, DIGIT, SPACE, SENTENCE_MARK, OTHER_MARK, OTHER = range(8)
N_CLASSES = 8
SHARE_STEPS = 10_000
# A text's say in which words are common grows up to this many words, so one huge text can't outvote the rest.
FULL_VOTE = 60
VOTE_STEPS = 1000
# Punctuation of every script marks sentences, except these marks and their wide forms.
RARE_MARKS = "#%&*/@[\\]_{}§¶†‡•‣‰‱※⁂"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICT = f"{MEASURES}, char_distance double, word_distance double, base_failed boolean, kept boolean"


@dataclass(frozen=True)
class Limits:
    """Limits of the rules; a distance is compared only from its minimum length on."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.17
    max_word_distance: float = 0.32
    far_char_distance: float = 0.35
    far_word_distance: float = 0.41
    min_chars_for_chars: int = 200
    min_words_for_words: int = 60

    def diverges(self, chars: float | None, words: float | None) -> bool:
        """Both distances over their limits, or one of them far over it."""
        both = (chars or 0) > self.max_char_distance and (words or 0) > self.max_word_distance
        return both or (chars or 0) > self.far_char_distance or (words or 0) > self.far_word_distance


@dataclass(frozen=True)
class LanguageProfile:
    """Usual shares of character classes, and shares of the commonest words (the last entry: all other words)."""

    lang: str | None
    words: dict[str, int]
    word_shares: np.ndarray
    char_shares: np.ndarray


def class_table() -> np.ndarray:
    """The character class of each code point; made once per task."""
    by_category = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER, "Zs": SPACE, "Zl": SPACE, "Zp": SPACE}
    by_major = {"L": OTHER_LETTER, "M": OTHER_LETTER, "N": DIGIT, "P": OTHER_MARK, "S": OTHER_MARK}
    table = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for point in range(0x30000):
        category = unicodedata.category(chr(point))
        table[point] = by_category.get(category, by_major.get(category[0], OTHER))
        if category[0] == "P" and unicodedata.normalize("NFKC", chr(point)) not in RARE_MARKS:
            table[point] = SENTENCE_MARK
    table[[ord(c) for c in WORD_SPACES]] = SPACE
    return table


def char_class_counts(text: str, table: np.ndarray) -> np.ndarray:
    """How many characters of ``text`` fall in each class."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.bincount(table[points], minlength=N_CLASSES)


def repeated_window_words(words: list) -> int:
    """Words inside any window of ``WINDOW`` words that the text holds at least twice.

    Windows are compared exactly: ranks of single words are combined into ranks of pairs,
    of fours and of eights.
    """
    if len(words) <= WINDOW:
        return 0
    seen: dict = {}
    ranks = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    step = 1
    while step < WINDOW:
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        distinct, ranks = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        step *= 2
    starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def text_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
        elif line.strip(WORD_SPACES):
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, WORD_SPACES)),
        sum(map(text.count, SYMBOLS)),
        dup_lines,
        repeated_window_words(words),
    )


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) of two distributions."""
    mean = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / mean), 0.0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def _profile_counts(max_chars: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Votes for short words (None: for any), and documents by share of each character class, added up per language in each task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = class_table()
        words: dict = {}
        shares: Counter = Counter()

        def rows() -> pd.DataFrame:
            found = [(lang, w, -1, None, n) for lang, counter in words.items() for w, n in counter.items()]
            found += [(lang, None, k, share, n) for (lang, k, share), n in shares.items()]
            return pd.DataFrame(found, columns=["lang", "word", "char_class", "share", "n"]).astype({"share": "Int32"})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if not text:
                    continue
                own = text.lower().split()
                vote = VOTE_STEPS * min(len(own), FULL_VOTE)
                votes = words.setdefault(lang, Counter({None: 0}))
                votes[None] += vote
                for word, n in Counter(own).items():
                    if len(word) <= max_chars and word.isalpha():
                        votes[word] += vote * n // len(own)
                steps = char_class_counts(text, table) * SHARE_STEPS // len(text)
                shares.update((lang, k, share) for k, share in enumerate(steps.tolist()))
            if sum(map(len, words.values())) > 300_000:
                yield rows()
                words, shares = {}, Counter()
        yield rows()

    return count


def language_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    n_words: int = 60,
    max_word_chars: int = 6,
    min_documents: int = 20,
    min_words: int = 1000,
) -> list[LanguageProfile]:
    """One profile per value of ``lang``, counted over all its texts.

    Common words are the ``n_words`` most frequent words of at most ``max_word_chars``
    letters. A value with fewer than ``min_documents`` texts or ``min_words`` words
    (60 at most of each text) gets no profile, so a few odd texts can't pass by matching themselves; they are held
    against the other languages. Only a few rows per profile reach the driver. An empty
    table gives no profiles.
    """
    counts = (
        docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
        .mapInPandas(_profile_counts(max_word_chars), "lang string, word string, char_class int, share int, n long")
        .groupBy("lang", "word", "char_class")
        .agg(F.sum("n").alias("n"), F.percentile("share", 0.5, F.col("n")).alias("share"))
    )
    best = Window.partitionBy("lang", F.col("word").isNull()).orderBy(F.col("n").desc(), "word", "char_class")
    rows = counts.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= max(n_words, N_CLASSES + 1))
    # Every text has one share of each class, so the counts of a class add up to the texts.
    of_lang, all_words = Window.partitionBy("lang"), F.col("word").isNull() & (F.col("char_class") < 0)
    rows = rows.select(
        "*",
        F.max(F.when(F.col("char_class") == 0, F.col("n"))).over(of_lang).alias("documents"),
        F.max(F.when(all_words, F.col("n"))).over(of_lang).alias("votes"),
    ).filter((F.col("documents") >= min_documents) & (F.col("votes") >= min_words * VOTE_STEPS))
    by_lang: dict = {}
    for row in rows.collect():
        by_lang.setdefault(row["lang"], []).append(row)
    profiles = []
    for name, found in sorted(by_lang.items(), key=lambda item: (item[0] is None, item[0] or "")):
        common = sorted((r for r in found if r["word"] is not None), key=lambda r: r["place"])[:n_words]
        total = next(r["n"] for r in found if r["word"] is None and r["char_class"] < 0)
        chars = np.zeros(N_CLASSES)
        for r in found:
            if r["char_class"] >= 0:
                chars[r["char_class"]] = r["share"]
        if total and chars.any():
            shares = np.array([r["n"] for r in common] + [total - sum(r["n"] for r in common)]) / total
            profiles.append(LanguageProfile(name, {r["word"]: k for k, r in enumerate(common)}, shares, chars / chars.sum()))
    return profiles


def distances(
    text: str, profiles: list[LanguageProfile], limits: Limits, table: np.ndarray
) -> tuple[float | None, float | None]:
    """Character and word distance to the nearest profile; None where the text is too short or there is no profile."""
    char_distance = word_distance = None
    if profiles and len(text) >= limits.min_chars_for_chars:
        counts = char_class_counts(text, table)
        char_distance = min(js_distance(counts / counts.sum(), p.char_shares) for p in profiles)
    words = text.lower().split()
    if profiles and len(words) >= limits.min_words_for_words:
        counter = Counter(words)
        word_distance = 1.0
        for p in profiles:
            shares = np.array([counter[w] for w in p.words] + [0], dtype=float)
            shares[-1] = len(words) - shares.sum()
            word_distance = min(word_distance, js_distance(shares / len(words), p.word_shares))
    return char_distance, word_distance


def judge_quality(text: Column, profiles: list[LanguageProfile], limits: Limits | None = None) -> Column:
    """A struct of the measures, both distances and the verdict for each text.

    NULL counts as an empty text. Texts under ``min_words`` words, or with too many words
    in repeated windows, fail the base rules; the rest are kept unless their profile
    diverges from that of every language.
    """
    limits = limits or Limits()

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = class_table()
        for batch in batches:
            rows = []
            for value in batch:
                value = value or ""
                measures = text_measures(value)
                n_words, n_repeat = measures[0], measures[-1]
                failed = n_words < limits.min_words or 100 * n_repeat > limits.max_repeat_percent * n_words
                chars, words = distances(value, profiles, limits, table)
                rows.append((*measures, chars, words, failed, not failed and not limits.diverges(chars, words)))
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in VERDICT.split(", ")])

    return F.pandas_udf(judge, VERDICT)(text)
