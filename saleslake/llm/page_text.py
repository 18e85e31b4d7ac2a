"""Main text of web pages, with each site's recurring template parts removed.

Every container element is hashed with all it holds. Spark counts on how many
pages of a host each hash occurs; containers that recur on many pages are
templates and are deleted with their content. Pages with the same text count
as one, so copies of an article do not make it a template. Paragraphs, headings and inline
elements are never templates: an article may quote the same sentence often.
Elements that never hold an article (navigation, forms, scripts, ...) go
everywhere, and if a page marks its article, nothing outside counts. A form or
a part named like a side part stays if it holds the only article.

NULL and empty pages have an empty text. Rows that repeat are judged alike.
A page without a host counts with the other pages without one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.session import ensure_checkpoint_dir

MIN_PAGES = 5
MIN_SHARE = 0.05
#: Stands among a page's marks for the page itself.
PAGE = 0
#: Elements that never hold an article's own text.
DROPPED = frozenset("nav header footer aside form script style noscript template head title button select textarea iframe svg dialog menu".split())
#: Elements that can be part of a site's template.
CONTAINERS = frozenset("div section ul ol table dl details figure nav header footer aside form".split())
#: Elements that hold the article; ``main`` is the surer sign, as side parts list other articles.
HOLDS = {"article": 1, "main": 2}
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr del ins label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in classes, ids and roles of parts that are not the article.
SIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal nav navbar "
    "navigation newsletter notice popup promo related share sharing sidebar signup social sponsor sponsored subscribe subscription".split()
)
#: Words that say what a wrapper holds or lacks, as in has-sidebar or no-comments.
ABOUT = frozenset("has no with without".split())
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""",
    re.S | re.I,
)


@lru_cache(maxsize=1 << 14)
def is_side(names: str) -> bool:
    """Whether one of the space-separated names is that of a part beside the article."""
    return any(SIDE_WORDS.intersection(words) and not ABOUT.intersection(words) for words in (re.split("[_-]+", name) for name in names.lower().split()))


class Part:
    """An element: its name, its texts and parts in order."""

    __slots__ = ("name", "dropped", "content", "mark", "holds")

    def __init__(self, name: str, attributes: str = ""):
        self.name = name
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        self.dropped = name in DROPPED or bool(names and name not in ("html", "body", "article", "main") and is_side(names))
        self.content: list[str | Part] = []
        self.mark = 0
        self.holds = 0

    def aside(self, least: int) -> bool:
        """Whether the part is left out; forms and named parts stay if they hold an article (``least`` 1) or the main element (2)."""
        return self.dropped and (self.holds < least or self.name in DROPPED and self.name != "form")


def parse(page: str) -> Part:
    """Tree of a page; end tags without a start are ignored, open elements end with their parent."""
    root = Part("")
    stack, at = [root], 0
    unclosed: Counter[str] = Counter()
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            stack[-1].content.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if token[2]:
            while unclosed[name]:
                closed = stack.pop().name
                unclosed[closed] -= 1
                if closed == name:
                    break
            continue
        if name in ("p", "li") and stack[-1].name == name:
            stack.pop()
            unclosed[name] -= 1
        part = Part(name, token[4])
        stack[-1].content.append(part)
        if name in HOLDS:
            for outer in reversed(stack):
                if outer.holds >= HOLDS[name]:
                    break
                outer.holds = HOLDS[name]
        if name not in VOID and not token[4].endswith("/"):
            stack.append(part)
            unclosed[name] += 1
    if at < len(page):
        stack[-1].content.append(page[at:])
    return root


def marks(root: Part) -> list[int]:
    """Hash every container below ``root`` with all it holds; returns the distinct hashes."""
    found: dict[int, None] = {}
    held: list[list[str]] = [[]]
    todo: list[str | Part | tuple[Part]] = [root]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            held[-1].append(x)
        elif isinstance(x, Part):
            if x.name in CONTAINERS:
                held.append([])
            held[-1].append(f"{x.name}\x01")
            todo.append((x,))
            todo.extend(reversed(x.content))
        elif x[0].name in CONTAINERS:
            x[0].mark = xxhash.xxh3_64_intdigest("\x00".join(held.pop()).encode("utf-8", "replace")) - (1 << 63)
            found[x[0].mark] = None
            held[-1].append(str(x[0].mark))
        else:
            held[-1].append("\x02")
    return list(found)


def _articles(root: Part) -> list[Part]:
    found, todo = [], [root]
    while todo:
        part = todo.pop()
        if part.name in HOLDS:
            found.append(part)
        else:
            todo.extend(x for x in reversed(part.content) if isinstance(x, Part) and not x.aside(2))
    return found


def _write(part: Part, templates: set[int], out: list[str], least: int) -> None:
    todo: list[str | Part] = [part]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            out.append(html.unescape(x))
            continue
        border = "" if x.name in INLINE else "\n"
        out.append(border)
        if x is part or not (x.aside(least) or x.mark and x.mark in templates):
            todo.append(border)
            todo.extend(reversed(x.content))


def _text(root: Part, templates: set[int]) -> str:
    out: list[str] = []
    articles = _articles(root)
    for part in articles or [root]:
        _write(part, templates, out, 2 if articles else 1)
    return " ".join("".join(out).split())


def main_text(page: str, templates: set[int]) -> str:
    """Text of the article, or of the whole page if it marks none, without template parts."""
    root = parse(page)
    marks(root)
    return _text(root, templates)


def _marks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, found = [], []
        for page in batch.column(2):
            root = parse(page.as_py() or "")
            found.append([PAGE, *marks(root)])
            texts.append(xxhash.xxh3_64_intdigest(_text(root, set()).encode("utf-8", "replace")) - (1 << 63))
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.int64()), pa.array(found, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "host", "text", "marks"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", set(templates.as_py() or ())) for page, templates in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    keyed = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("key"))
    found = keyed.select("key", "host", "html").mapInArrow(_marks_of, "key long, host string, text long, marks array<long>")
    ensure_checkpoint_dir(pages.sparkSession)
    rows = found.select("key", "host", "text", F.explode("marks").alias("mark")).checkpoint()
    counts = rows.groupBy("host", "mark").agg(F.countDistinct("text").alias("n"))
    n_pages = counts.where(F.col("mark") == PAGE).select("host", F.col("n").alias("pages"))
    recurring = counts.where((F.col("mark") != PAGE) & (F.col("n") >= MIN_PAGES))
    templates = recurring.join(n_pages, "host").where(F.col("n") >= MIN_SHARE * F.col("pages")).select("host", "mark")
    of_page = rows.where(F.col("mark") != PAGE).join(templates, ["host", "mark"]).groupBy("key").agg(F.collect_set("mark").alias("templates"))
    texts = keyed.join(of_page, "key", "left").select("page_id", "url", "html", "templates").mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
