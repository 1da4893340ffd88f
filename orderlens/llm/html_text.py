"""Main text of web pages, found by differencing each page against the page with the nearest URL.

Pages of one host are built from one template, and neighbours by URL path share most of it.
The text lines of a page and its nearest neighbour with a different article are aligned by
their longest common subsequence, and shared lines are deleted. Elements such as ``nav`` or
``footer`` are never text. An ``article`` or ``main`` element is a check on the comparison: if
it holds most of what is left, it is the text, with the passages that other articles share.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.url_filter import host_of, path_of
from orderlens.session import fresh_work_dir

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
# Elements inside a line; all others begin a new one. br and td leave a space.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup td th time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(["article", "main"])
ARTICLE_START = re.compile(r"<article\b", re.IGNORECASE)
# The lowest bits of a line's key hold its length in bytes, up to this many.
MAX_LENGTH = 1023
# Lines from this length on are paragraphs. Pages hold the same article if they share more than
# half of their paragraphs, or nearly all of their text when neither has any.
PARAGRAPH = 60
SAME_PARAGRAPHS = 0.5
SAME_SHORT_LINES = 0.85
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements, and whole names in class, id or role, that mark parts of a page beside its article.
BESIDE = frozenset("title nav footer aside button select menu dialog".split())
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal"
    " nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe"
    " ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle comment-list comment-section comments-area commentlist comments-section user-comments"
    " contentinfo cookie-banner cookie-bar cookie-consent cookie-notice main-menu main-nav main-navigation nav-bar nav-menu newsletter-signup"
    " page-footer related-articles related-posts related-stories share-buttons sharing side-bar site-footer site-nav"
    " social-links social-media social-share sponsored-content top-nav".split()
)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)", re.IGNORECASE)
# Starts of elements that end an open p, which holds none of them.
ENDS_P = HEADINGS | frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header"
    " hgroup hr main menu nav ol p pre search section summary table ul".split()
)
ROWS = frozenset("tr tbody thead tfoot".split())
CELLS = ROWS | {"td", "th"}
# Elements whose end tag may be missing: what holds them, and the elements beside them that end them.
OPTIONAL_END = {
    "li": (frozenset(["ul", "ol", "menu"]), frozenset(["li"])),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dl"]), frozenset(["dt", "dd"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["table"]), CELLS)),
    **dict.fromkeys(ROWS, (frozenset(["table"]), ROWS)),
}


def _has_beside_name(attributes: str) -> bool:
    return bool(attributes) and any(
        not BESIDE_NAMES.isdisjoint(value.strip("\"'").lower().split()) for value in NAMES.findall(attributes)
    )


def _may_be_beside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element lies beside the article unless it turns out to hold it."""
    if name == "form" or (name == "header" and not in_article):
        return True
    return name not in HEADINGS and name not in ("html", "body", "main") and _has_beside_name(attributes)


def _skipped_end(skipped: str, depth: int, name: str, closes: bool) -> tuple[int, bool]:
    """Open elements of a skipped one after a tag, itself included, and whether the tag itself lies outside."""
    if skipped == "p":
        if name == "p" and closes:
            return 0, False
        ends = name in ENDS_P or (closes and (name in OPTIONAL_END or name in ("body", "html")))
        return (0, True) if ends else (depth, False)
    if skipped in OPTIONAL_END:
        holders, beside = OPTIONAL_END[skipped]
        if name in holders:
            depth += -1 if closes else 1
            return depth, not depth
        if depth == 1 and name in beside:
            return 0, not (closes and name == skipped)
        return depth, False
    if name == skipped:
        depth += -1 if closes else 1
    return depth, False


def page_lines(page: str) -> list[tuple[str, int]]:
    """Text lines of a page, each with the number of the innermost article element around it, or 0.

    White space in a line becomes one space. Elements left open end with the page, or where
    HTML ends them without a tag. An element that only its name, or being a form or header,
    places beside the article is read after all if it holds a main element, a first-level
    heading or the page's only article element.
    """
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    articles: list[int] = []
    skipped, depth, position, n_articles = "", 0, 0, 0
    resume = -1  # Where reading goes on if the skipped element holds the article.
    only_article = len(ARTICLE_START.findall(page)) == 1

    def end_line() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            lines.append((line, articles[-1] if articles else 0))
        parts.clear()

    tags = MARKUP.finditer(page)
    while tag := next(tags, None):
        if not skipped:
            parts.append(page[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        closes = bool(tag["close"])
        if skipped:
            if resume >= 0 and not closes and (name in ("main", "h1") or (name == "article" and only_article)):
                skipped, position, tags = "", resume, MARKUP.finditer(page, resume)
                continue
            depth, outside = _skipped_end(skipped, depth, name, closes)
            if not depth:
                skipped = ""
            if not outside:
                continue
        if name not in INLINE:
            end_line()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if closes:
            if name in ARTICLE and articles:
                articles.pop()
        elif name in BESIDE:
            skipped, depth, resume = name, 1, -1
        elif name not in VOID and not (name == "article" and only_article) and _may_be_beside(name, tag["attributes"], bool(articles)):
            skipped, depth, resume = name, 1, tag.end()
            if name == "article":
                resume = -1
        elif name in ARTICLE:
            n_articles += 1
            articles.append(n_articles)
    if not skipped:
        parts.append(page[position:])
    end_line()
    return lines


def shared_lines(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Places in ``own`` of one longest common subsequence with ``other``."""
    places: dict[int, list[int]] = {}
    for k in range(len(other) - 1, -1, -1):
        places.setdefault(other[k], []).append(k)
    # The smallest end in ``other`` of a common subsequence of each length, and how it was reached.
    ends: list[int] = []
    chains: list[tuple] = []
    for k, line in enumerate(own):
        for place in places.get(line, ()):
            length = bisect_left(ends, place)
            chain = (k, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                chains.append(chain)
            else:
                ends[length], chains[length] = place, chain
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[0])
        chain = chain[1]
    return found[::-1]


def line_key(line: str) -> int:
    """A signed 64-bit hash of a line whose lowest bits are the line's length."""
    data = line.encode("utf-8", "surrogatepass")
    return (xxhash.xxh3_64_intdigest(data) & ~MAX_LENGTH | min(len(data), MAX_LENGTH)) - 2**63


def same_article(own: Collection[int], other: Collection[int]) -> bool:
    """Whether two pages, given as line keys, hold one article, or the first has no line of its own."""

    def length(lines: Collection[int]) -> int:
        return sum(line & MAX_LENGTH for line in lines)

    a, b, share = set(own), set(other), SAME_SHORT_LINES
    if a <= b:
        return True
    long_a, long_b = ({line for line in lines if line & MAX_LENGTH >= PARAGRAPH} for lines in (a, b))
    if long_a or long_b:
        a, b, share = long_a, long_b, SAME_PARAGRAPHS
    return length(a & b) > share * max(length(a), length(b))


def different_before(pages: Sequence[tuple[str, str, Sequence[int]]]) -> list[int]:
    """For each page (host, path, lines) the place of the last one before it with its host and a different article, or -1.

    Pages are in order of host. A run of copies is passed in one step, through what its last
    page found.
    """
    found: list[int] = []
    for k, (host, _, lines) in enumerate(pages):
        place = k - 1
        while place >= 0 and pages[place][0] == host and same_article(lines, pages[place][2]):
            place = found[place]
        found.append(place if place >= 0 and pages[place][0] == host else -1)
    return found


def neighbours(pages: Sequence[tuple[str, str, Sequence[int]]]) -> list[list[int]]:
    """Places of the nearest pages with a different article on both sides of each page, in order of host and path."""
    after = [len(pages) - 1 - k if k >= 0 else -1 for k in different_before(pages[::-1])][::-1]
    return [[k for k in pair if k >= 0] for pair in zip(different_before(pages), after, strict=True)]


def common_beginning(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _line_keys(page: Column) -> Column:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[line_key(line) for line, _ in page_lines(value or "")] for value in batch])

    return F.pandas_udf(run, "array<long>")(page)


def _range_pages(rows: pd.DataFrame) -> tuple[pd.DataFrame, list[tuple[str, str, list[int]]]]:
    rows = rows.sort_values(["host", "path", "key"])
    return rows, [(h, p, x.tolist()) for h, p, x in zip(rows["host"], rows["path"], rows["lines"], strict=True)]


def _range_edges(rows: pd.DataFrame) -> pd.DataFrame:
    """The first and last page of a range, and the nearest ones to them with a different article."""
    rows, pages = _range_pages(rows)
    beside = neighbours(pages)
    places = sorted({0, len(pages) - 1, *beside[0], *beside[-1]})
    return rows.iloc[places][["range", "host", "path", "lines"]].assign(place=range(len(places)))


def _compare_range(edges: dict[int, list[tuple[str, str, list[int]]]]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Shared lines of the pages of a range; the edges of all other ranges stand for the pages beyond it."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = int(rows["range"].iloc[0])
        rows, pages = _range_pages(rows)
        ends = {pages[0][0], pages[-1][0]}
        before, after = (
            [page for number in sorted(edges) if side(number) for page in edges[number] if page[0] in ends]
            for side in (lambda number: number < own, lambda number: number > own)
        )
        everything = [*before, *pages, *after]
        keys, shared = [], []
        for place, (key, beside) in enumerate(zip(rows["key"], neighbours(everything)[len(before) : len(before) + len(pages)], strict=True)):
            if beside:
                _, path, lines = pages[place]
                nearest = max(beside, key=lambda k: common_beginning(path, everything[k][1]))
                keys.append(key)
                shared.append([lines[k] for k in shared_lines(lines, everything[nearest][2])])
        return pd.DataFrame({"key": pd.Series(keys, dtype="int64"), "shared": pd.Series(shared, dtype=object)})

    return compare


def _shared_with_nearest(rows: DataFrame) -> DataFrame:
    """(key, shared) for each page of (key, host, path, lines) whose host has a page with a different article.

    The nearest path stands near a page's own in sorted order. Pages are dealt out by ranges
    of host and path and stored, so a large host is spread over many tasks; a few pages from
    the edges of each range are handed to all others.
    """
    spark, folder = rows.sparkSession, fresh_work_dir(rows.sparkSession, "page_lines")
    rows.repartitionByRange("host", "path", "key").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    ranges = spark.read.parquet(folder).groupBy("range")
    edges: dict[int, list[tuple[str, str, list[int]]]] = {}
    found = ranges.applyInPandas(_range_edges, "range int, host string, path string, lines array<long>, place int")
    for row in sorted(found.collect(), key=lambda r: (r["range"], r["place"])):
        edges.setdefault(row["range"], []).append((row["host"], row["path"], row["lines"]))
    return ranges.applyInPandas(_compare_range(edges), "key long, shared array<long>")


def main_lines(lines: Sequence[tuple[str, int]], shared: Collection[int] | None) -> list[str]:
    """The lines of a page's main text; ``shared`` is None if there was no page to compare it with.

    Lines that the page shares are deleted, unless an article element holds most of
    the other text: then the text is that element alone, whatever stands beside it.
    """
    gone = frozenset(() if shared is None else shared)
    is_shared = [bool(gone) and line_key(line) in gone for line, _ in lines]
    lengths: dict[int, int] = {}
    for (line, article), deleted in zip(lines, is_shared, strict=True):
        if not deleted:
            lengths[article] = lengths.get(article, 0) + len(line)
    most = max(lengths, key=lengths.__getitem__, default=0)
    article = most if most and 2 * lengths[most] > sum(lengths.values()) else -1
    return [line for (line, inside), deleted in zip(lines, is_shared, strict=True) if (inside == article if article > 0 else not deleted)]


def _parsed(page: Column) -> Column:
    """The lines of a page and the article element of each, as two arrays."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_lines(value or "") for value in batch]
            yield pd.DataFrame({"text": [[line for line, _ in lines] for lines in found], "inside": [[k for _, k in lines] for lines in found]})

    return F.pandas_udf(run, "text array<string>, inside array<int>")(page)


def _text_without(lines: Column, inside: Column, shared: Column) -> Column:
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(["\n".join(main_lines(list(zip(text, articles, strict=True)), gone)) for text, articles, gone in zip(*batch, strict=True)], dtype=object)

    return F.pandas_udf(run, "string")(lines, inside, shared)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    A NULL page, or one without text, gives an empty text. A page whose host has no page with
    a different article has nothing to be compared with: its text is the article element that
    holds most of it, or else all its lines.
    """
    spark = pages.sparkSession
    keyed = pages.select("page_id", "url", "html", F.xxhash64("url", "html").alias("key"))
    rows = keyed.select("key", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), _line_keys(F.col("html")).alias("lines"))
    filled = rows.filter(F.size("lines") > 0).dropDuplicates(["key"])
    folder = fresh_work_dir(spark, "shared_lines")
    _shared_with_nearest(filled).write.parquet(folder)
    # Only the lines of a page travel to the join, not its markup.
    parsed = keyed.select("page_id", "url", "key", _parsed(F.col("html")).alias("page"))
    text = _text_without(F.col("page.text"), F.col("page.inside"), F.col("shared"))
    texts = parsed.join(spark.read.parquet(folder), "key", "left").withColumn("text", text)
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
