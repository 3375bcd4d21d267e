"""The main text of web pages, by markup and by differencing with the nearest page.

A page is cut into lines at its block elements, and lines that the markup itself
sets apart are dropped: menus, notices, adverts, forms, scripts, reader comments.
Names are read narrowly inside an article (or main) element, as articles name
their own parts by their titles.  If any lines stand inside such elements, the
others are dropped too.

Then each page is compared with its neighbour: pages are ordered by URL path
within each host, the neighbour with more of the path in common is the partner,
and the lines of both are aligned by their longest common subsequence.  Shared
lines are furniture and go, unless the page's own text holds them: an article
element with any line of its own stays whole, and elsewhere a shared line stays
between two own lines of its block.

Pages are dealt to ranges of about a thousand in that order, whatever the number
of partitions, so a host with many pages is spread over many tasks.  The pages at
the edges of a range are also sent to the range beside it; if such a page is empty
or a copy, the one beyond it stays unseen.

Defined results: a null or empty page has an empty text.  Pages without a URL form
one host.  Neighbours with the same lines (copies) count as one page.  A page
without any own line, like a copy of part of its partner, keeps all its lines, as
does a page that is alone with its host.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import chain, groupby, pairwise
from math import isqrt
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.common import read_table

#: Neither pattern gives back what it took, so both take linear time on any page.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""")
#: Pages in a range, about, and ranges at most.
RANGE_PAGES = 1000
MOST_RANGES = 10_000
#: Keys drawn for each range, so that ranges come out about even.
DRAWN = 8
#: Characters of text in a batch of results, about.
BATCH_CHARS = 4 << 20
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
ARTICLE = {"article", "main"}
#: Elements that group lines into blocks.
HOLDERS = {"article", "main", "section", "div", "center", "details", "td", "body"}
#: Elements that hold no main text.
APART = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object", "video", "audio", "head"}
#: Words in a class, id or role that mark an element as no main text.
APART_NAMES = set(
    "ad ads advert adverts advertisement adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr notice popup modal overlay "
    "newsletter subscribe signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments disqus replies "
    "respond share sharing social related recommended widget toolbar pagination pager search contentinfo complementary alert dialog".split()
)
#: Longer names that mark the same inside an article, where only whole names count.
APART_NAMES_WHOLE = APART_NAMES | set("ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-notice newsletter-signup related-articles related-posts share-buttons social-share".split())
#: Elements whose id is often made from a title.
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6", *INLINE}


def _names_apart(name: str, told: dict[str, str], in_article: bool) -> bool:
    """Whether a class, id or role marks the element as no main text."""
    told = {key: told[key].strip("\"'").lower() for key in ("class", "id", "role") if key in told}
    if not in_article:
        return any(not APART_NAMES.isdisjoint(re.split(r"[^a-z]+", value)) for value in told.values())
    if name in TITLED or "section" in told.get("class", "").split():
        told.pop("id", None)
    return any(not APART_NAMES_WHOLE.isdisjoint(value.split()) for value in told.values())


def _is_apart(name: str, attributes: str, in_article: bool) -> bool:
    if name in APART or name == "header" and not in_article:
        return True
    if not attributes or attributes.isspace():
        return False
    told = {key.lower(): value for key, value in reversed(_ATTRIBUTE.findall(attributes))}
    return "hidden" in told or name not in ("html", "body", *ARTICLE) and _names_apart(name, told, in_article)


def page_lines(page: str) -> tuple[list[str], list[int]]:
    """The lines that may be main text, and the number of the block that each stands in."""
    found: list[tuple[str, int, bool]] = []  # line, block, in an article
    line: list[str] = []
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # name, block, in an article, set apart
    depth: Counter[str] = Counter()
    blocks = 0

    def end_line() -> None:
        _, block, inside, apart = stack[-1]
        if not apart and (text := " ".join(unescape("".join(line)).split())):
            found.append((text, block, inside))
        line.clear()

    at = 0
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            line.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1]:
                end = re.compile(rf"</{name}\b[^>]*+(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in VOID:
            if name not in INLINE:
                line.append(" ")
            continue
        if tag[1]:
            if depth[name]:
                if name not in INLINE or stack[-1][3] != stack[-2][3]:
                    end_line()
                closed = ""
                while closed != name:
                    closed = stack.pop()[0]
                    depth[closed] -= 1
            continue
        _, block, inside, apart = stack[-1]
        own = apart or _is_apart(name, tag[3], inside)
        if name not in INLINE or own != apart:
            end_line()
        inside = inside or name in ARTICLE and not own
        if name in ARTICLE or name in HOLDERS and not inside:
            block = blocks = blocks + 1
        stack.append((name, block, inside, own))
        depth[name] += 1
    line.append(page[at:])
    end_line()
    if any(inside for _, _, inside in found):
        # an article's number is negative: it stays or goes as a whole
        found = [(text, -block, inside) for text, block, inside in found if inside]
    return [x[0] for x in found], [x[1] for x in found]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``others``.

    A state has a bit for each of the others, which is 0 where the common
    subsequence so far grows by one.  Only about as many states as the root of the
    number of lines are held at once; the way back computes the rest again.
    """
    places: dict[str, int] = {}
    for j, text in enumerate(others):
        places[text] = places.get(text, 0) | 1 << j
    full = (1 << len(others)) - 1

    def states(state: int, start: int, end: int) -> Iterator[int]:
        for text in lines[start:end]:
            match = state & places.get(text, 0)
            state = ((state + match) | (state - match)) & full
            yield state

    stride = isqrt(len(lines)) + 1
    held = [full]
    for start in range(0, len(lines), stride):
        *_, last = states(held[-1], start, start + stride)
        held.append(last)
    found: set[int] = set()
    j = len(others) - 1
    for start in reversed(range(0, len(lines), stride)):
        before = held[start // stride]
        rows = [before, *states(before, start, start + stride)]
        for i in reversed(range(1, len(rows))):
            while j >= 0 and rows[i] >> j & 1:
                j -= 1
            if j >= 0 and rows[i - 1] >> j & 1:
                found.add(start + i - 1)
                j -= 1
    return found


def own_text(lines: list[str], blocks: list[int], shared: set[int]) -> str:
    """The lines left when the shared ones go that no own text holds."""
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i not in shared:
            first.setdefault(block, i)
            last[block] = i
    if not first:
        return " ".join(lines)
    return " ".join(line for i, (line, block) in enumerate(zip(lines, blocks)) if block in first and (block < 0 or first[block] <= i <= last[block]))


@F.arrow_udf(T.StructType().add("lines", T.ArrayType(T.StringType())).add("blocks", T.ArrayType(T.IntegerType())))
def _lines(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        found = [page_lines(page.as_py() or "") for page in column]
        yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.list_(pa.string())), pa.array([x[1] for x in found], pa.list_(pa.int32()))], ["lines", "blocks"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main texts of pages that come in order of range, host and path."""
    head = next(batches, None)
    if head is None:
        return
    id_type = head.schema.field("page_id").type

    def pages() -> Iterator[dict]:
        for batch in chain([head], batches):
            for start in range(0, len(batch), 64):
                yield from batch.slice(start, 64).to_pylist()

    def texts() -> Iterator[tuple]:
        before = page = None
        for after in chain(_runs(pages()), [None]):
            if page:
                near = [x for x in (before, after) if x and x["lines"] and (x["range"], x["host"]) == (page["range"], page["host"])]
                left = [own_text(page["lines"], page["blocks"], shared_lines(page["lines"], x["lines"])) for x in near] or [" ".join(page["lines"])]
                for page_id, url, path in page["copies"]:
                    alike = [len(commonprefix([x["path"], path])) for x in near] or [0]
                    yield page_id, url, left[alike.index(max(alike))]
            before, page = page, after

    def written(rows: list[tuple]) -> pa.RecordBatch:
        ids, urls, found = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(urls, pa.string()), pa.array(found, pa.string())], ["page_id", "url", "text"])

    rows: list[tuple] = []
    size = 0
    for row in texts():
        rows.append(row)
        size += len(row[2]) + 100
        if size > BATCH_CHARS:
            yield written(rows)
            rows, size = [], 0
    if rows:
        yield written(rows)


def _runs(pages: Iterator[dict]) -> Iterator[dict]:
    """One page for each run of neighbours with the same lines; ``copies`` has (page_id, url, path) of all but guests."""
    for _, run in groupby(pages, lambda x: (x["range"], x["host"], x["lines"])):
        page = next(run)
        page["copies"] = [(x["page_id"], x["url"], x["path"]) for x in chain([page], run) if not x["is_guest"]]
        yield page


def _placer(cuts: list[str], guests: dict[str, list[int]]):
    """A function from a page's key to its range, followed by the ranges that it visits."""

    @F.arrow_udf("array<int>")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array([[bisect_right(cuts, key), *guests.get(key, ())] for key in keys.to_pylist()], pa.list_(pa.int32()))

    return place


def _ranged(pages: DataFrame) -> tuple[int, DataFrame]:
    """The number of ranges, and the rows of ``pages`` with their ``range``.

    Rows at the edges of a range come once more as guests of the range beside it.
    """
    every = max(RANGE_PAGES, -(-pages.count() // MOST_RANGES))
    drawn = pages.where(F.pmod(F.xxhash64("key"), F.lit(max(every // DRAWN, 1))) == 0).select("key").collect()
    cuts = sorted({row.key for row in drawn})[DRAWN - 1 :: DRAWN]
    own = _placer(cuts, {})(F.col("key"))[0]
    edges = pages.select("key", own.alias("range")).groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("range").collect()
    guests: dict[str, list[int]] = {}
    for one, two in pairwise(edges):
        guests.setdefault(one["last"], []).append(two["range"])
        guests.setdefault(two["first"], []).append(one["range"])
    placed = pages.select("*", F.posexplode(_placer(cuts, guests)(F.col("key"))).alias("nth", "range"))
    return len(cuts) + 1, placed.withColumn("is_guest", F.col("nth") > 0)


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of each row of ``pages`` (page_id, url, html)."""
    url = F.coalesce("url", F.lit(""))
    placed = pages.select(
        "page_id",
        "url",
        "html",
        F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*://[^/?#]*)?([^?#]*)", 1).alias("path"),
    ).withColumn("key", F.concat_ws("\0", "host", "path", url, F.col("page_id").cast("string")))
    ranges, ranged = _ranged(placed)
    parsed = ranged.select("range", "key", "is_guest", "page_id", "url", "host", "path", _lines("html").alias("found"))
    ordered = parsed.select("*", "found.*").drop("found").repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "key")
    return ordered.mapInArrow(_texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
