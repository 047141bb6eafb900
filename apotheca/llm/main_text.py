"""Extract the main text of web pages by paths on which the pages of a host agree.

Every page is cut into blocks of text. Each block knows the container it stands in, as a
path of tags and classes whose digits are generalised (``body/div.post-#``). Menus, forms,
adverts, reader comments and the like are left out by their tags, roles and class names.
Blocks within an ``article`` or ``main`` belong to that one. The pages of a host then vote
with their text, less what stands in links. The path with most votes wins, with everything
inside it. Outside articles, the winner's siblings and the containers around it win too
where their text differs from page to page, as a heading's does and a notice's doesn't.
All pages are extracted anew with the winning paths of their host.

Null or empty html gives an empty text, repeated pages are extracted each on its own, and
pages without a url vote together. A page without any winning path uses its own best one.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from apotheca.llm.frames import broadcast_if_small, column, free_name, stored, text_of

#: A comment, an element whose content isn't markup, a declaration, or a tag with its attributes.
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|(?P<raw>script|style|title|textarea|xmp|iframe|noembed|noframes)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|(?P<open_raw>\Z))"
    r"|[!?][^>]*+>"
    r"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^<>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>)",
    re.IGNORECASE | re.DOTALL,
)
_CUT_TAG = re.compile(r"<[a-z/!?].*", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")

CONTAINERS = frozenset("body main article section div td th center details blockquote aside nav header footer form menu dialog figure".split())
#: Tags that begin and end a block of text, besides the containers.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre address hr table caption thead tbody tfoot tr figcaption summary html head hgroup fieldset legend".split())
#: Elements that hold no text of the article. A header inside an article holds its heading and stays.
NOISE_TAGS = frozenset("nav footer aside form menu dialog noscript template svg canvas object audio video button select option datalist".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Class names and ids of parts that surround an article; they may have a prefix or a suffix, as in ``site-footer``.
NOISE_NAMES = re.compile(
    r"(?:^|[-_])(?:nav|navbar|navigation|menus?|breadcrumbs?|pagination|pager|toc|masthead|topbar|(?:site|page|global)[-_]?header|footer|side[-_]?bar|widgets?"
    r"|ads?|adverts?|advertisements?|adsense|banner|sponsor(?:ed)?|promos?|promotion|cookies?|consent|gdpr|notices?|popup|pop[-_]up|modal|overlay"
    r"|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|recommendations"
    r"|comments?|comment[-_]?list|respond|replies|disqus|skip[-_]?link|hidden|sr[-_]only)"
    r"(?:[-_]?(?:wrap|wrapper|container|area|list|section|box|block|bar|inner|content|unit|slot|form|links?|buttons?|icons?|tools?|banner|footer|text|top|bottom|left|right|main|\d+))*$",
    re.IGNORECASE,
)
_NOT_NOISE = re.compile(r"^(?:has|no|with|without|is|not)[-_]", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
#: Elements that end where one of these begins, as their end tags may be left out.
_ENDS = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th"), "option": ("option",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
DEEPEST = 100  # containers in a path; deeper ones count as their parent


@dataclass(frozen=True)
class Part:
    """A block of text, the path of its container, and how many of its characters are in links."""

    path: str
    text: str
    linked: int


@dataclass
class _Open:
    tag: str
    path: str
    depth: int
    noise: bool


def _is_noise(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in NOISE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    if "hidden" in attributes or attributes.get("role", "").lower() in NOISE_ROLES or _HIDDEN.search(attributes.get("style", "")):
        return True
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return any(NOISE_NAMES.search(n) and not _NOT_NOISE.match(n) for n in names)


class _Reader:
    """Follows the open elements of a page and gathers its blocks."""

    def __init__(self) -> None:
        self.parts: list[Part] = []
        self.stack, self.open, self.skipped = [_Open("", "", 0, False)], Counter(), 0
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False

    def text(self, raw: str) -> None:
        if raw and not self.skipped:
            self.pieces.append(raw)
            self.linked += len(raw) * self.in_link

    def end_block(self) -> None:
        words = html.unescape("".join(self.pieces)).split() if self.pieces else ()
        if words:
            self.parts.append(Part(self.stack[-1].path, " ".join(words), self.linked))
        self.pieces, self.linked = [], 0

    def close(self) -> None:
        last = self.stack.pop()
        self.open[last.tag] -= 1
        self.skipped -= last.noise

    def end_tag(self, tag: str) -> None:
        if tag in CONTAINERS or tag in BREAKS:
            self.end_block()
        if self.open[tag]:
            while self.stack[-1].tag != tag:
                self.close()
            self.close()

    def start_tag(self, tag: str, raw: str) -> None:
        attributes = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(raw)} if "=" in raw or "hidden" in raw else {}
        noise = _is_noise(tag, attributes, self.open["article"] + self.open["main"] > 0)
        blocks = tag in CONTAINERS or tag in BREAKS
        if blocks or noise:
            self.end_block()
        if blocks:
            self.in_link = False
        while self.stack[-1].tag in _ENDS.get(tag, ()) or (blocks and self.stack[-1].tag == "p"):
            self.close()
        if tag in EMPTY_TAGS or not (tag in CONTAINERS or noise):
            return
        above = self.stack[-1]
        path, depth = above.path, above.depth
        if not noise and depth < DEEPEST:
            step = ".".join([tag, *sorted({_DIGITS.sub("#", c) for c in attributes.get("class", "").lower().split()})])
            path, depth = f"{path}/{step}" if path else step, depth + 1
        self.stack.append(_Open(tag, path, depth, noise))
        self.open[tag] += 1
        self.skipped += noise


def _tokens(page: str) -> Iterator[re.Match]:
    """Every piece of markup up to the last that is closed; finding ``<`` first is much faster than searching."""
    last, at = page.rfind(">") + 1, page.find("<")
    while 0 <= at < last:
        token = _TOKEN.match(page, at, last)
        if token:
            yield token
        at = page.find("<", token.end() if token else at + 1)


def page_parts(page: str) -> list[Part]:
    """The blocks of text of a page that aren't marked as something else than content, in order."""
    reader, at, rest = _Reader(), 0, True
    for token in _tokens(page):
        reader.text(page[at : token.start()])
        at = token.end()
        rest = token["open_comment"] is None and token["open_raw"] is None
        tag = (token["tag"] or "").lower()
        if tag == "a":
            reader.in_link = not token["end"]
        elif tag == "br":
            reader.text(" ")
        if tag and token["end"]:
            reader.end_tag(tag)
        elif tag:
            reader.start_tag(tag, token["attributes"])
    if rest:
        reader.text(_CUT_TAG.sub("", page[at:]))
    reader.end_block()
    return reader.parts


def region(path: str) -> str:
    """The path up to its innermost ``article`` or ``main``, or all of it."""
    steps = path.split("/")
    inner = [i for i, step in enumerate(steps, 1) if step.split(".")[0] in ("article", "main")]
    return "/".join(steps[: inner[-1]]) if inner else path


def page_votes(parts: list[Part]) -> dict[str, tuple[float, int]]:
    """For each region of a page, its share of the page's text outside links, and a checksum of its text."""
    chars, sums = defaultdict(int), defaultdict(int)
    for part in parts:
        own = region(part.path)
        chars[own] += max(0, len(part.text) - 2 * part.linked)  # nothing where half is linked
        sums[own] = zlib.crc32(part.text.encode("utf-8", "replace"), sums[own])
    total = sum(chars.values()) or 1
    return {path: (n / total, sums[path]) for path, n in chars.items() if n}


def _within(path: str, outer: str) -> bool:
    return path == outer or not outer or path.startswith(outer + "/")


def extract(page: str, winners: list[str] | None) -> str:
    """The text of a page's blocks within the winning paths, or within its own best one if there are none."""
    parts = page_parts(page)
    kept = [p.text for p in parts if any(region(p.path) == w or (w and _within(p.path, w)) for w in winners or ())]
    if not kept and (votes := page_votes(parts)):
        best = max(votes, key=lambda path: (votes[path][0], path))
        kept = [p.text for p in parts if _within(p.path, best)]
    return "\n\n".join(kept)


def host_paths(pages: DataFrame, host: str, page: str) -> DataFrame:
    """One row per ``host``: the ``paths`` that hold the main text of its pages."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h.as_py(), path, share, digest) for h, p in zip(*batch.columns) for path, (share, digest) in page_votes(page_parts(p.as_py())).items()]
            kinds = (pa.string(), pa.string(), pa.float64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "path", "share", "digest"])

    votes = pages.select(column(pages, host), column(pages, page)).mapInArrow(vote, "host string, path string, share double, digest long")
    # a path has one row per host, however many pages there are
    paths = stored(votes.groupBy("host", "path").agg(F.sum("share").alias("votes"), F.count("*").alias("pages"), F.approx_count_distinct("digest").alias("texts")), "page-paths")
    winner = paths.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("winner"))
    parent = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    around = (parent(F.col("path")) == parent(F.col("winner"))) | F.startswith("winner", F.concat("path", F.lit("/")))
    in_article = F.regexp_like("winner", F.lit(r"(^|/)(article|main)(\.[^/]*)?$"))
    varied = (F.col("pages") > 1) & (2 * F.col("texts") >= F.col("pages"))
    won = paths.join(winner, "host").where((F.col("path") == F.col("winner")) | (~in_article & around & varied))
    return won.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("paths"))


def extract_main_text(pages: DataFrame, page: str = "html", url: str = "url", into: str = "text") -> DataFrame:
    """Add ``into``, the main text of every page: its blocks, with an empty line between them."""
    host, markup, of, paths = (free_name(pages, n) for n in ("_host", "_html", "_of", "_paths"))
    named = pages.withColumns({host: F.coalesce(F.lower(F.try_parse_url(column(pages, url).cast("string"), F.lit("HOST"))), F.lit("")), markup: text_of(pages, page)})
    winners = stored(host_paths(named, host, markup), "host-paths").select(F.col("host").alias(of), F.col("paths").alias(paths))

    @F.arrow_udf(StringType())
    def text(found: pa.Array, won: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py(), w.as_py()) for p, w in zip(found, won)], pa.string())

    joined = named.join(broadcast_if_small(winners), F.col(host) == F.col(of), "left")
    return joined.select(*[column(joined, c) for c in pages.columns if c.lower() != into.lower()], text(F.col(markup), F.col(paths)).alias(into))
