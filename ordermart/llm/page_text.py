"""Main text of web pages, told from what a neighbouring page of the same host also has.

Pages are put in order of host and URL path, so that a page lies beside those most like
it. Their lines are aligned by longest common subsequence, and lines that both have are
taken for furniture of the site. Near copies of a page are passed over, as they would take
its article too. A page that marks its article itself keeps that whole: two pages may well
carry the same lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import read_table

#: Pages in a range of URLs, about. A task reads ranges one after another.
RANGE_PAGES = 2000
#: Ranges at most, so that their bounds fit every task; beyond, ranges hold more pages.
MAX_RANGES = 20_000
#: Share of the characters from which two pages count as copies of one.
COPY_SHARE = 0.8

#: Elements whose text never belongs to an article.
_ASIDE = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "noscript", "object", "select", "svg", "template"}
#: Elements that don't part text into blocks.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that can go without an end tag, with those whose start ends them and those that hold them.
_ENDED_BY = {"li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(script|style|textarea|iframe|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)", re.S | re.I)
# A tag that never ends takes the rest of the page, so no part of it is read twice.
_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]|=\s*(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|))*+)(?:>|\Z)")
_ATTRIBUTE = re.compile(r"([^\s=/\"']++)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s\"']*+)))?")
#: Whole names of elements that hold something other than an article, and roles that say the same.
_FURNITURE = re.compile(
    r"(?:(?:site|global|main|top|bottom|left|right|primary|secondary|cookie|social|user|reader)[_-]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus\w*|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?:[_-](?:area|banner|bar|box|buttons?|container|form|links?|list|notice|posts?|section|wrap|wrapper))?", re.I)
_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search"}


def _named_furniture(attributes: str) -> bool:
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in reversed(list(_ATTRIBUTE.finditer(attributes)))}
    names = [*values.get("class", "").split(), values.get("id", "").strip()]
    return values.get("role", "").strip().lower() in _ROLES or any(map(_FURNITURE.fullmatch, names))


def blocks(html: str) -> list[tuple[str, bool]]:
    """Texts of a page's blocks outside its furniture, and whether each lies in a marked article.

    An article inside furniture counts only if the page has no other text."""
    html = _RAW.sub(" ", html)
    out: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    # Open elements: name, whether it is furniture, whether it marks an article. Plain inline elements are left out.
    stack: list[tuple[str, bool, bool]] = []
    open_: Counter = Counter()
    # Furniture around the article and inside it, and articles.
    around = within = articles = at = 0

    def end_block() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            out.append((text, articles > 0, around > 0))
        parts.clear()

    def close(name: str) -> None:
        nonlocal around, within, articles
        while True:
            last, furniture, article = stack.pop()
            open_[last] -= 1
            articles -= article
            if furniture and articles:
                within -= 1
            elif furniture:
                around -= 1
            if last == name:
                return

    for tag in _TAG.finditer(html):
        if not within:
            parts.append(html[at:tag.start()])
        at = tag.end()
        closing, name = tag[1] == "/", tag[2].lower()
        if name not in _INLINE:
            end_block()
        elif name in ("br", "img"):
            parts.append(" ")
        if closing:
            if open_[name]:
                end_block()
                close(name)
            continue
        if name in _VOID or name in ("html", "body") or tag[3].endswith("/"):
            continue
        if name not in _INLINE and stack and stack[-1][0] == "p":
            close("p")
        if name in _ENDED_BY:
            ended, holders = _ENDED_BY[name]
            if last := next((e[0] for e in reversed(stack) if e[0] in ended or e[0] in holders), None):
                if last in ended:
                    close(last)
        furniture = name in _ASIDE and not (name == "header" and articles) or bool(tag[3]) and _named_furniture(tag[3])
        article = name in ("article", "main") and not furniture
        if furniture or name not in _INLINE or open_[name]:
            if furniture:
                end_block()
                if articles:
                    within += 1
                else:
                    around += 1
            articles += article
            stack.append((name, furniture, article))
            open_[name] += 1
    if not within:
        parts.append(html[at:])
    end_block()
    if all(held for _, _, held in out):
        return [(text, True) for text, inside, _ in out if inside]
    return [(text, inside) for text, inside, held in out if not held]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in `a` of a longest common subsequence with `b`."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(page: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """Lines of a page that its neighbour lacks; those of a marked article always, and then no others."""
    if any(inside for _, inside in page):
        return "\n".join(line for line, inside in page if inside)
    lines = [line for line, _ in page]
    shared = common_lines(lines, [line for line, _ in neighbour]) if neighbour else set()
    if len(shared) == len(lines):  # a page of which the other is a longer form
        shared = set()
    return "\n".join(line for i, line in enumerate(lines) if i not in shared)


def _alike(a: str, b: str) -> int:
    """Length of the common beginning."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def are_copies(a: list[tuple[str, bool]], b: list[tuple[str, bool]]) -> bool:
    """Whether two pages have nearly all their text in common."""
    x, y = (Counter(line for line, _ in page) for page in (a, b))
    size = lambda lines: sum(len(line) * n for line, n in lines.items())
    return size(x & y) >= COPY_SHARE * max(size(x), size(y))


def _order(place: str, url: str | None, page_id: int | None) -> tuple[str, str, int]:
    """Where a page stands: by host and path, then by the whole URL and the id, so that one path can fill many ranges."""
    return place, url or "", -1 if page_id is None else page_id


def _compared(rows: list[tuple], wanted: range) -> Iterator[tuple[int | None, str | None, str]]:
    """page_id, url and text of the wanted among sorted (page_id, url, place, size, page)."""

    @lru_cache(64)
    def lines(i: int) -> list[tuple[str, bool]]:
        text = pa.decompress(rows[i][4], rows[i][3], "zstd", asbytes=True).decode()
        return [(line[1:], line[0] == "1") for line in text.split("\n")] if text else []

    # The nearest page that differs, on each side; that of a copy will do for the page itself.
    different: dict[tuple[int, int], int | None] = {}

    def neighbour(i: int, step: int) -> int | None:
        passed, j, host = [], i, rows[i][2].partition("\n")[0]
        while (i, step) not in different:
            passed.append(j)
            j += step
            if not 0 <= j < len(rows) or rows[j][2].partition("\n")[0] != host:
                found = None
            elif not are_copies(lines(i), lines(j)):
                found = j
            elif (j, step) in different:
                found = different[j, step]
            else:
                continue
            different.update(((k, step), found) for k in passed)
        return different[i, step]

    for i in wanted:
        page, near = lines(i), []
        if not any(inside for _, inside in page):
            near = [j for j in (neighbour(i, -1), neighbour(i, 1)) if j is not None]
        nearest = max(near, key=lambda j: _alike(rows[i][2], rows[j][2]), default=None)
        yield *rows[i][:2], main_text(page, None if nearest is None else lines(nearest))


def range_bounds(keyed: DataFrame) -> list[tuple[str, str, int]]:
    """First places of all ranges but the first, from a sample of (place, url, page_id)."""
    ranges = min(MAX_RANGES, keyed.count() // RANGE_PAGES + 1)
    sample = keyed.select("place", "url", "page_id", F.xxhash64("page_id", "url").alias("h")).orderBy("h").limit(20 * ranges).collect()
    return sorted(_order(r.place, r.url, r.page_id) for r in sample)[20::20]


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line feeds. A null or empty page, or one without an article,
    gives an empty text. Pages without a URL count as of one host; a page alone on its
    host has no lines removed by comparison. Repeated rows are pages of their own; other
    columns are ignored."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.concat_ws("\n", host, path).alias("place"), F.col("html").cast("string").alias("html"))
    bounds = range_bounds(keyed)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                found = [blocks(html or "") for html in batch.column(3).to_pylist()]
                packed = ["\n".join(f"{inside:d}{line}" for line, inside in page).encode() for page in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bisect_right(bounds, _order(*p)) for p in zip(*(batch.column(i).to_pylist() for i in (2, 1, 0)))], pa.int32()), *batch.columns[:3],
                     pa.array([len(p) for p in packed], pa.int64()), pa.array([pa.compress(p, "zstd", asbytes=True) for p in packed], pa.binary())],
                    ["range", "page_id", "url", "place", "size", "page"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[tuple] = []  # the last page of the batch before
        for batch in batches:
            rows = [*before, *zip(*(c.to_pylist() for c in batch.columns[1:]))]
            done, before = len(before), rows[-1:]
            for first in range(done, len(rows), 500):
                found = _compared(rows, range(first, min(first + 500, len(rows))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.string()))], ["page_id", "url", "text"])

    parsed = keyed.mapInArrow(read, "range int, page_id long, url string, place string, size long, page binary")
    # Each task reads its pages in order, a batch at a time, however many share a range.
    return parsed.repartition("range").sortWithinPartitions("range", "place", "url", "page_id", "size").mapInArrow(compare, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return extracted(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
