"""Toxicity of documents: abusive terms found despite misspelling, judged in their context.

A lexicon of abusive terms is learned from labelled documents. An entry is a whole word or
the beginning of a family of words. Its trie is walked together with a Levenshtein
automaton, so one pass over a word finds every entry within the allowed number of edits.
Each find counts as abuse or, when its context window puts it in quotation marks or next to
a reporting word, as quotation. A logistic model turns the counts into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
# A word whose letters may be replaced by digits or symbols, as in id1ot.
TOKEN = re.compile(r"[^\W\d_]+(?:[\d*@$!#+]{1,3}[^\W\d_]+)*")
END = "$"
MIN_STEM = 4
MAX_STEM = 9
# Opening quotation marks with the marks that close them. A mark between letters is an apostrophe.
QUOTES = {'"': '"', "'": "'", "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "’": "’", "‚": "‘’"}
MARKS = "\"'“”„«»‘’‚"
OPENING = re.compile(rf"(?<![\w.,;:!?…])[{MARKS}](?!\s)|«(?=\s)")
CLOSING = re.compile(rf"(?<!\s)[{MARKS}](?!\w)|(?<=\s)»")
# Words that report what somebody else said.
REPORTING = frozenset(["said", "says", "called", "quote", "quoted", "quotes", "word", "wrote", "term", "slur"])
MASK = re.compile(r"[\d*@$!#+](?<=[^\W\d_].)[\d*@$!#+]{0,2}[^\W\d_]")
CONTEXT_CHARS = 40
N_FEATURES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries (whole words end in ``$``), the weights of the document features, and ordinary words that look like misspelled entries."""

    lexicon: tuple[str, ...]
    weights: tuple[float, ...]
    ordinary: tuple[str, ...] = ()


class TermMatcher:
    """Finds lexicon entries in words within ``max_edits`` edits.

    States of the product of trie and Levenshtein automaton are sets of (trie node, edits
    so far), made when first reached and kept, so most words cost a few dictionary
    lookups. Stems and words shorter than ``min_fuzzy`` letters must match exactly, and so
    must the first letter of every entry.
    """

    def __init__(self, lexicon: tuple[str, ...], max_edits: int = 1, min_fuzzy: int = 4) -> None:
        self.max_edits = max_edits
        self.children: list[dict[str, int]] = [{}]
        self.stem_end: list[bool] = [False]
        self.word_end: list[bool] = [False]
        self.depth = [0]
        self.fuzzy = [False]
        for entry in lexicon:
            letters, node = entry.rstrip(END), 0
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    for column in (self.stem_end, self.word_end, self.fuzzy):
                        column.append(False)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
                self.fuzzy[node] |= len(letters) >= min_fuzzy and entry.endswith(END)
            (self.word_end if entry.endswith(END) else self.stem_end)[node] = True
        self.start = frozenset([(0, 0)])
        self.steps: dict = {}

    def _step(self, state: frozenset, letter: str) -> frozenset:
        """All nodes reached by reading ``letter``; deletions are followed at once."""
        reached: dict[int, int] = {}

        def add(node: int, edits: int) -> None:
            if edits <= self.max_edits and edits < reached.get(node, self.max_edits + 1):
                reached[node] = edits
                for child in self.children[node].values():
                    if self.fuzzy[child]:
                        add(child, edits + 1)

        for node, edits in state:
            exact = self.children[node].get(letter)
            if exact is not None:
                add(exact, edits)
            if self.depth[node]:
                if self.fuzzy[node]:
                    add(node, edits + 1)
                for child in self.children[node].values():
                    if self.fuzzy[child]:
                        add(child, edits + 1)
        return frozenset(reached.items())

    def edits(self, word: str) -> int:
        """Fewest edits between ``word`` and an entry, or -1 when none is near enough."""
        state, best = self.start, self.max_edits + 1
        for letter in word:
            after = self.steps.get((state, letter))
            if after is None:
                after = self._step(state, letter)
                self.steps[state, letter] = after
            if not after:
                return best if best <= self.max_edits else -1
            state = after
            if best and any(not e and self.stem_end[node] for node, e in state):
                best = 0
        best = min([best, *(e for node, e in state if self.word_end[node])])
        return best if best <= self.max_edits else -1


def is_quotation(text: str, start: int, end: int) -> bool:
    """Whether the context window shows the term as quoted: inside quotation marks or after a reporting word."""
    first, last = max(0, start - CONTEXT_CHARS), end + CONTEXT_CHARS
    if not REPORTING.isdisjoint(WORD.findall(text, first, start)):
        return True
    opened = max((m.start() for m in OPENING.finditer(text, first, start)), default=-1)
    if opened < 0 or any(m.start() > opened for m in CLOSING.finditer(text, first, start) if m.end() < start):
        return False
    closers = QUOTES.get(text[opened], "")
    return any(m[0] in closers for m in CLOSING.finditer(text, end, last + 1) if m.end() <= last)


def unquoted_words(text: str) -> set[str]:
    """Words that a lower-case text uses at least once without quoting them."""
    words = set(WORD.findall(text))
    if REPORTING.isdisjoint(words) and not OPENING.search(text):
        return words
    found: set[str] = set()
    for match in WORD.finditer(text):
        if match[0] not in found and not is_quotation(text, match.start(), match.end()):
            found.add(match[0])
    return found


def find_terms(text: str, matcher: TermMatcher, known: dict[str, int]) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of the lexicon entries in a lower-case text; ``known`` keeps the edits of words seen before.

    Digits and symbols inside a word separate its parts, or stand for letters if no part is an entry.
    """

    words, masked = set(WORD.findall(text)), MASK.search(text)
    if masked:
        words.update(TOKEN.findall(text))
    for word in words:
        if word not in known:
            known[word] = matcher.edits(word)
    entries = {word: known[word] for word in words if known[word] >= 0}
    if not entries:
        return
    for token in (TOKEN if masked else WORD).finditer(text):
        parts = [token] if token[0].isalpha() else [*WORD.finditer(text, token.start(), token.end())]
        for part in [part for part in parts if part[0] in entries] or [token]:
            if part[0] in entries:
                yield part.start(), part.end(), entries[part[0]]


def text_features(text: str, matcher: TermMatcher, known: dict[str, int]) -> list[float]:
    """Logs of the numbers of exact, misspelled and quoted finds, and the share of words that are finds."""
    text = text.lower()
    exact = near = quoted = 0
    for start, end, edits in find_terms(text, matcher, known):
        if is_quotation(text, start, end):
            quoted += 1
        elif edits:
            near += 1
        else:
            exact += 1
    if not exact + near + quoted:
        return [0.0] * N_FEATURES
    return [*np.log1p([exact, near, quoted]), 10 * exact / len(WORD.findall(text))]


def _features_udf(model: ToxicityModel, text: Column) -> Column:
    """Per text its features, or its score when the model has weights."""
    lexicon, weights, ordinary = model.lexicon, model.weights, model.ordinary

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher, known = TermMatcher(lexicon), dict.fromkeys(ordinary, -1)
        for batch in batches:
            if len(known) > 200_000:
                known = dict.fromkeys(ordinary, -1)
            rows = [text_features(value or "", matcher, known) for value in batch]
            if not weights:
                yield pd.Series(rows)
            else:
                x = np.array(rows).reshape(-1, N_FEATURES)
                yield pd.Series(1 / (1 + np.exp(-(weights[0] + x @ np.array(weights[1:])))))

    return F.pandas_udf(run, "double" if weights else "array<double>")(text)


def _count_terms(wanted: frozenset[str] | None, min_documents: int):
    """Documents per term, added up within each task: all terms, or of the ``wanted`` ones those used without quoting."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = set()
                lower = (text or "").lower()
                for word in set(WORD.findall(lower)) if wanted is None else unquoted_words(lower):
                    terms.add(word + END)
                    terms.update(word[:k] for k in range(MIN_STEM, min(len(word), MAX_STEM) + 1))
                counts.update(terms if wanted is None else terms & wanted)
        yield pd.DataFrame(list(counts.items()), columns=["term", "n"])

    return count


def _term_documents(texts: DataFrame, wanted: frozenset[str] | None, min_documents: int) -> dict[str, int]:
    counted = texts.select("text").mapInPandas(_count_terms(wanted, min_documents), "term string, n long")
    total = counted.groupBy("term").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_documents)
    return {r["term"]: r["n"] for r in total.collect()}


def _word_documents(texts: DataFrame, chooser: Callable[[], Callable[[str], bool]]) -> dict[str, dict[int, int]]:
    """Documents by label (0 or 1) of each word that ``chooser()``, made once per task, picks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        picks, known, counts = chooser(), {}, Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                for word in set(WORD.findall((text or "").lower())):
                    if word not in known:
                        known[word] = picks(word)
                    if known[word]:
                        counts[word, toxic] += 1
        yield pd.DataFrame([(w, t, n) for (w, t), n in counts.items()], columns=["word", "toxic", "n"])

    counted = texts.select("text", "toxic").mapInPandas(count, "word string, toxic int, n long")
    found: dict[str, dict[int, int]] = {}
    for row in counted.groupBy("word", "toxic").agg(F.sum("n").alias("n")).collect():
        found.setdefault(row["word"], {})[row["toxic"]] = row["n"]
    return found


def add_full_words(lexicon: tuple[str, ...], toxic: DataFrame) -> tuple[str, ...]:
    """The lexicon with every word of toxic texts that begins with one of its stems, so that its misspellings are found."""
    stems = tuple(entry for entry in lexicon if not entry.endswith(END))
    words = _word_documents(toxic, lambda: lambda word: word.startswith(stems)) if stems else {}
    return tuple(sorted({*lexicon, *(word + END for word in words)}))


def ordinary_words(lexicon: tuple[str, ...], sample: DataFrame, n_toxic: int, n_clean: int, min_lift: float) -> tuple[str, ...]:
    """Words of clean texts that look like misspelled entries but are less than ``min_lift`` times as frequent in toxic ones."""

    def chooser() -> Callable[[str], bool]:
        matcher = TermMatcher(lexicon)
        return lambda word: matcher.edits(word) > 0

    found = _word_documents(sample, chooser)
    return tuple(sorted(w for w, n in found.items() if n.get(0, 0) / n_clean * min_lift > n.get(1, 0) / n_toxic))


def choose_lexicon(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, min_lift: float) -> tuple:
    """Terms at least ``min_lift`` times as frequent in toxic documents as unquoted in clean ones; longer forms of a chosen stem are left out.

    Counts are smoothed by half a document, so a term needs some support to qualify.
    """

    def lift(term: str) -> float:
        return (toxic[term] / n_toxic) / ((clean.get(term, 0) + 0.5) / n_clean)

    chosen: set[str] = set()
    for term in sorted((t for t in toxic if lift(t) >= min_lift), key=lambda t: (len(t.rstrip(END)), t)):
        letters = term.rstrip(END)
        if not any(letters[:k] in chosen for k in range(MIN_STEM, len(letters) + 1)):
            chosen.add(term)
    return tuple(sorted(chosen))


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method; the first weight is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (y - p) - penalty * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w = w + np.linalg.solve(hessian, gradient)
    return tuple(float(v) for v in w)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_documents: int = 5, min_lift: float = 50.0
) -> ToxicityModel:
    """Learn lexicon and weights from at most ``max_labelled`` labelled documents, chosen by hash of their id.

    ``labels`` holds doc_id and toxic (0 or 1); rows with a NULL in either are left out, and
    a document with both labels counts as toxic. Without toxic or without clean examples
    the lexicon is empty and every text gets the same score: the share of toxic examples.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        sample.unpersist()
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 1) if n_toxic + n_clean else 0.25
        return ToxicityModel((), (float(np.log(share / (1 - share))), *[0.0] * N_FEATURES))
    toxic = _term_documents(sample.filter("toxic = 1"), None, min(min_documents, max(2, n_toxic // 20)))
    clean = _term_documents(sample.filter("toxic = 0"), frozenset(toxic), 1)
    lexicon = choose_lexicon(toxic, clean, n_toxic, n_clean, min_lift=min(min_lift, n_clean / 5))
    lexicon = add_full_words(lexicon, sample.filter("toxic = 1"))
    ordinary = ordinary_words(lexicon, sample, n_toxic, n_clean, min_lift=min(min_lift, n_clean / 5))
    rows = sample.select("toxic", _features_udf(ToxicityModel(lexicon, (), ordinary), F.col("text")).alias("x")).toPandas()
    sample.unpersist()
    return ToxicityModel(lexicon, fit_weights(np.array(rows["x"].tolist()), rows["toxic"].to_numpy(dtype=float)), ordinary)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance (0 to 1) that a text is toxic; NULL counts as an empty text."""
    return _features_udf(model, text)
