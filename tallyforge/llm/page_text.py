"""The main text of web pages, by comparing each page with the page of the nearest URL on its host.

Pages of one host share their template. Two neighbours' lines are aligned by their longest common subsequence. A line that most
of such comparisons on its host find on both pages goes from all of the host's pages, inside an article too; a passage that only some
neighbours share stays everywhere. Neighbours with a copy of the same article are passed over, however many they are, since they would
take it away. Markup then settles what a comparison can't: menus or adverts that differ from page to page go too, and so does what stands
beside an article, unless the article is the smaller part (a teaser, say).
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.llm.staging import list_column, positioned, stored, streamed_groups
from tallyforge.sources.tables import read_table

#: Elements that end a line of text before and after them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose text is never shown or never belongs to an article.
HIDDEN = frozenset("script style noscript template head title iframe object svg canvas audio video".split())
APART = frozenset("nav header footer aside menu form button select textarea dialog".split())
CONTENT = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that set an element apart from the article.
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|nav|navbar|navigation|newsletter|"
    r"notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
#: Neighbouring pages compared in one group.
STRETCH = 64


class _Lines(HTMLParser):
    """Collects a page's lines as (text, in an article, set apart)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self.words: list[str] = []
        self.open: list[tuple[str, str]] = []  # elements that change how text counts, with "hidden", "apart" or "content"

    def _end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            kinds = [kind for _, kind in self.open]
            self.lines.append((text, "content" in kinds, "apart" in kinds))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        names = " ".join(value for key, value in attrs if value and key in ("class", "id", "role"))
        if tag in HIDDEN:
            self.open.append((tag, "hidden"))
        elif tag in APART or (names and tag not in ("html", "body") and APART_NAMES.search(names)):
            self.open.append((tag, "apart"))
        elif tag in CONTENT:
            if not any(kind == "content" for _, kind in self.open):
                self.open = []  # an article is no part of a menu that was never closed
            self.open.append((tag, "content"))
        elif any(name == tag for name, _ in self.open):
            self.open.append((tag, ""))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not any(kind == "hidden" for _, kind in self.open):
            self.words.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool, bool]]:
    """The visible lines of a page, each with whether it lies in an article and whether markup sets it apart."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    return parser.lines


def shared_lines(own: np.ndarray, other: np.ndarray) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    places: dict[int, list[int]] = {}
    for j, line in enumerate(other.tolist()):
        places.setdefault(line, []).append(j)
    ends: list[int] = []  # smallest end in ``other`` of a common subsequence of each length
    last: list[tuple] = []
    for i, line in enumerate(own.tolist()):
        for j in reversed(places.get(line, ())):
            at = bisect_left(ends, j)
            link = (i, last[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                last.append(link)
            else:
                ends[at], last[at] = j, link
    found, link = [], last[-1] if last else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_lines(html.as_py()) for html in batch.column(3)]
        lines = pa.array([[_hash_of(text) for text, _, _ in page] for page in pages], pa.list_(pa.int64()))
        sizes = pa.array([[len(text) if content and not apart else 0 for text, content, apart in page] for page in pages], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], lines, sizes], ["page_id", "host", "path", "lines", "in_article"])


def _hash_of(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _common_prefix(a: str, b: str) -> int:
    same = 0
    for x, y in zip(a, b):
        if x != y:
            break
        same += 1
    return same


def _same_article(lines: np.ndarray, in_article: np.ndarray, other: np.ndarray) -> bool:
    """Whether more than half of an article's text, by the characters of its lines, stands on the other page."""
    return 2 * in_article[np.isin(lines, other)].sum() > in_article.sum()


def _lines_of(rows: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The lines of each page and the characters that each of them has in an article."""
    values, sizes = list_column(rows, "lines")
    weights, _ = list_column(rows, "in_article")
    ends = np.cumsum(sizes)
    return tuple([column[end - size : end] for end, size in zip(ends, sizes)] for column in (values, weights))


def _breaks(key: tuple, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each host of a stretch the last page ``before`` a change of article and the first one ``after`` a change, by their positions.

    A change lies between two neighbours of which neither holds the other's article. ``before`` leaves out the change that ends the stretch,
    ``after`` the one that begins it: a neighbouring stretch sees those pages anyway.
    """
    lines, in_article = _lines_of(rows)
    hosts, own, places = (rows.column(c).to_pylist() for c in ("host", "own", "position"))
    found = {host: [None, None] for host, inside in zip(hosts, own) if inside}
    for i in range(1, len(hosts)):
        if hosts[i - 1] != hosts[i] or _same_article(lines[i], in_article[i], lines[i - 1]) or _same_article(lines[i - 1], in_article[i - 1], lines[i]):
            continue
        if own[i]:
            found[hosts[i]][0] = places[i - 1]
        if own[i - 1] and found[hosts[i]][1] is None:
            found[hosts[i]][1] = places[i]
    before, after = ([pair[side] for pair in found.values()] for side in (0, 1))
    columns = pa.array(list(found), pa.string()), pa.array([key[0]] * len(found), pa.int64()), pa.array(before, pa.int64()), pa.array(after, pa.int64())
    yield pa.RecordBatch.from_arrays(list(columns), ["host", "stretch", "before", "after"])


def _beyond_copies(ordered: DataFrame, rows: DataFrame) -> DataFrame:
    """For each stretch the nearest pages of its hosts, before and after it, that lie beyond a change of article.

    Copies of one article may fill whole stretches; these pages are what they are compared with.
    """
    breaks = streamed_groups(rows, ["stretch"], _breaks, "host string, stretch long, before long, after long", ["position"])
    along = Window.partitionBy("host").rowsBetween(Window.unboundedPreceding, -1)
    nearest = F.array(F.max("before").over(along.orderBy("stretch")), F.min("after").over(along.orderBy(F.desc("stretch"))))
    places = breaks.select("stretch", nearest.alias("places")).select("stretch", F.explode("places").alias("position")).filter("position IS NOT NULL")
    return ordered.join(places, "position").withColumns({"own": F.lit(False), "beyond": F.lit(True)})


def _differenced(key: tuple, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each page of a stretch the places of the lines that it shares with its nearest neighbour in URL order that has another article.

    Pages without such a neighbour on their host are left out.
    """
    lines, in_article = _lines_of(rows)
    hosts, paths = rows.column("host").to_pylist(), rows.column("path").to_pylist()
    ids, own, beyond = (rows.column(c).to_pylist() for c in ("page_id", "own", "beyond"))
    pages, shared = [], []
    for i, page in enumerate(ids):
        if own[i]:
            near = []
            for side in (range(i - 1, -1, -1), range(i + 1, len(ids))):
                on_host = takewhile(lambda j: hosts[j] == hosts[i], side)
                near += islice((j for j in on_host if beyond[j] or not _same_article(lines[i], in_article[i], lines[j])), 1)
            if near:
                pages.append(page)
                shared.append(shared_lines(lines[i], lines[max(near, key=lambda j: _common_prefix(paths[i], paths[j]))]))
    yield pa.RecordBatch.from_arrays([pa.array(pages, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], ["page_id", "shared"])


def _text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, shared in zip(batch.column(2), batch.column(3)):
            lines = page_lines(html.as_py())
            gone = set(shared.as_py() or ())
            own = [(text, content) for i, (text, content, apart) in enumerate(lines) if not apart and i not in gone]
            inside, beside = (sum(len(text) for text, content in own if content == part) for part in (True, False))
            if any(content for _, content, _ in lines) and (inside >= beside or not shared.is_valid):
                own = [(text, content) for text, content in own if content]
            texts.append("\n".join(text for text, _ in own))
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def _on_every_page(ordered: DataFrame, shared: DataFrame) -> DataFrame:
    """For each compared page the places of the lines that belong to its host's template."""
    lines = ordered.select(F.col("page_id").alias("row_key"), "host", F.posexplode("lines").alias("place", "line"))
    compared = ordered.select(F.col("page_id").alias("row_key"), "host", "lines").join(shared, "row_key")
    found = F.posexplode(F.transform("lines", lambda line, i: F.struct(line.alias("line"), F.array_contains("shared", i).alias("both"))))
    votes = compared.select("host", found.alias("place", "vote")).groupBy("host", "vote.line").agg(F.avg(F.col("vote.both").cast("int")).alias("share"))
    template = stored(votes.filter("share >= 0.5").select("host", "line"), "template-lines")
    gone = lines.join(template, ["host", "line"]).groupBy("row_key").agg(F.collect_set("place").alias("gone"))
    none = F.array().cast("array<int>")
    return shared.join(gone, "row_key", "left").select("row_key", F.coalesce("gone", none).alias("shared"))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page (``page_id, url, html``) as ``page_id, url, text, n_chars``.

    Lines are joined in page order by one line break; white space within a line is one space. Pages without any text, null or empty
    ones included, get an empty text. A page without a neighbour to compare is judged by its markup alone, and so is one without a url. Of rows
    that repeat a page_id each is judged on its own. Other columns are not read.
    """
    whole = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    whole = whole.withColumn("row_key", F.xxhash64("page_id", "url", "html"))
    place = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:www\.)?([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    hashed = whole.select(F.col("row_key").alias("page_id"), F.lower(F.regexp_extract(url, place, 1)).alias("host"), F.regexp_extract(url, place, 2).alias("path"), "html")
    ordered = positioned(hashed.mapInArrow(_hashed, "page_id long, host string, path string, lines array<long>, in_article array<int>"), ["host", "path", "page_id"])
    stretch = F.floor(F.col("position") / STRETCH)
    at = F.col("position") % STRETCH
    meets = (
        F.when(at == 0, F.array(stretch, stretch - 1)).when(at == STRETCH - 1, F.array(stretch, stretch + 1)).otherwise(F.array(stretch))
    )
    rows = ordered.select("*", stretch.alias("home"), F.explode(meets).alias("stretch")).withColumn("own", F.col("home") == F.col("stretch"))
    columns = ["page_id", "host", "path", "lines", "in_article", "position", "stretch", "own"]
    rows = rows.select(*columns, F.lit(False).alias("beyond")).union(_beyond_copies(ordered, rows).select(*columns, "beyond"))
    shared = stored(streamed_groups(rows, ["stretch"], _differenced, "page_id long, shared array<int>", ["position"]), "shared-lines")
    shared = shared.groupBy(F.col("page_id").alias("row_key")).agg(F.any_value("shared").alias("shared"))
    return whole.join(_on_every_page(ordered, shared), "row_key", "left").select("page_id", "url", "html", "shared").mapInArrow(
        _text, "page_id long, url string, text string, n_chars long"
    )


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return main_text(read_table(spark, data_dir, "pages"))
