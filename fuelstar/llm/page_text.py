"""Main text of web pages from the template that the pages of a host share.

Elements and texts are tokens, told apart by their place in the page.  Tokens at
a place that occur equally often on every page of a host form an equivalence
class.  A text in the class of its own element stands there on every page that
has the element, so it belongs to the template; texts that vary fill its slots.
The main text is what fills the slots outside menus, adverts, forms and the
like, or all article and main elements where the host marks its text by them.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.storage import stored

# Comments, tags and declarations; repetition is possessive and an unclosed one runs to the end, so a page is read once.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>][^\s>]*+)?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
# Elements whose content isn't text, or is never part of an article.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas"}
SKIPPED = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
STRUCTURE = {"html", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "figure"} | SKIPPED
BREAKS = STRUCTURE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "blockquote", "pre", "hr", "figcaption", "caption", "address"}
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
# Words in class, id and role that name such parts, alone or together with words that only say where or in what shape they stand.
ASIDE = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "consent", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
PLACING = {
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "global", "inner", "item", "items", "left", "links",
    "list", "main", "outer", "page", "panel", "posts", "primary", "reader", "right", "secondary", "signup", "site", "slot", "top", "unit", "user", "widget", "wrap", "wrapper",
}
# Inside an article these hold its headings.
HEADINGS = {"header", "masthead", "banner"}
# Elements that end when one of their kind begins, and the elements that keep them apart.
ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
MAIN = {"main", "article"}
# Share of a host's pages that a class must be on to belong to the template, and pages with different texts that it takes to tell.
SUPPORT, LEAST_PAGES = 0.5, 3
SALTS = 32


def _names_aside(value: str, inside_main: bool) -> bool:
    """Whether one of the names in a class, id or role is that of a part that isn't main text."""
    aside = ASIDE - HEADINGS if inside_main else ASIDE
    for name in value.split():
        words = {w for w in re.split(r"[\W_]+", name) if w and not any(c.isdigit() for c in w)}
        if words & aside and words <= ASIDE | PLACING:
            return True
    return False


def _kind(name: str, attributes: str, inside_main: bool) -> tuple[str, bool]:
    """Name of a tag with its class, id and role, and whether its content is to be skipped."""
    skipped = name in SKIPPED and not (inside_main and name in HEADINGS)
    if "=" not in attributes and "hidden" not in attributes.lower():
        return name, skipped
    values = [next(filter(None, m.groups()), "").lower() for m in NAMED.finditer(attributes)]
    words = {w for value in values for w in re.split(r"[\W_]+", value) if w and not w.isdigit()}
    named = name not in {"html", "body", "article", "main"} and any(_names_aside(value, inside_main) for value in values)
    kind = ".".join([name, *sorted(words)]) if name in STRUCTURE else name
    return kind, skipped or named or bool(HIDDEN.search(NAMED.sub("", attributes)))


def read_page(page: str) -> Iterator[tuple[str, bool, str | None]]:
    """Places and texts of a page in order: (place, skipped, text), with text empty where a place begins and None between blocks.

    A place is the path of structural elements.  End tags close the elements
    opened since their start; those without a start are ignored.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # name, place, skipped
    at = 0
    while found := TAG.search(page, at):
        if found.start() > at:
            yield stack[-1][1], stack[-1][2], page[at : found.start()]
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if not found[1] and name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            yield stack[-1][1], stack[-1][2], " "
        if found[1]:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if opened:
                del stack[opened:]
        else:
            # A paragraph ends where any block begins, an item where the next one does.
            if name in BREAKS and stack[-1][0] == "p":
                stack.pop()
            if name in ITEMS:
                opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in ITEMS[name] or stack[i][0] == name), 0)
                if stack[opened][0] == name:
                    del stack[opened:]
            plain = "=" not in found[3] and "hidden" not in found[3].lower()
            if name in STRUCTURE or (name not in VOID and not plain):
                kind, skipped = _kind(name, found[3], _is_main(stack[-1][1]))
                if skipped or name in STRUCTURE:
                    stack.append((name, f"{stack[-1][1]}>{kind}", skipped or stack[-1][2]))
                    yield stack[-1][1], stack[-1][2], ""
        if name in BREAKS:
            yield stack[-1][1], stack[-1][2], None
    if at < len(page):
        yield stack[-1][1], stack[-1][2], page[at:]


def page_blocks(page: str) -> Iterator[tuple[str, str]]:
    """Places and texts of a page's blocks outside all skipped parts; an element that begins is a block without text."""
    at, parts = "", []
    for place, skipped, text in [*read_page(page), ("", False, None)]:
        if text is None:
            if block := " ".join(html.unescape("".join(parts)).split()):
                yield at, block
            parts.clear()
        elif not skipped and text:
            at = at if parts else place
            parts.append(text)
        elif not skipped:
            yield place, ""


def _key(*values: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(values).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _is_main(place: str) -> bool:
    return any(step.split(".")[0] in MAIN for step in place.split(">"))


TOKENS = pa.schema([("host", pa.string()), ("page", pa.int64()), ("place", pa.string()), ("text", pa.int64()), ("times", pa.int64())])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each place (``text`` NULL) and each text at a place occurs on a page; pages with the same texts have one key.

    What an article or main element holds is its text, not template, and isn't listed.
    """
    for batch in batches:
        rows = []
        for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            blocks = list(page_blocks(page))
            key = _key(*(text for _, text in blocks if text))
            outside = {place: not _is_main(place.rpartition(">")[0]) for place in {place for place, _ in blocks}}
            found = Counter((place, _key(place, text) if text else None) for place, text in blocks if outside[place] and not (text and _is_main(place)))
            rows += [(host, key, place, text, times) for (place, text), times in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [()] * 5, TOKENS, strict=True)], schema=TOKENS)


def host_templates(pages: DataFrame) -> DataFrame:
    """What the pages of each host share: ``host, mains, template``.

    ``pages`` has ``host`` and ``html``.  ``mains`` are the places of outermost
    article and main elements on at least ``SUPPORT`` of the host's pages,
    ``template`` the keys of texts that always stand at their place.
    """
    seen = stored(pages.select("host", "html").mapInArrow(_tokens, "host string, page long, place string, text long, times long").distinct(), "page-tokens")
    # An occurrence vector is known by the sum of hashes of its pages and counts.
    vector = F.sum(F.pmod(F.xxhash64("page", "times"), F.lit(1 << 32)))
    tokens = seen.groupBy("host", "place", "text").agg(F.count("*").alias("pages"), vector.alias("vector"))
    classes = tokens.groupBy("host", "place", "vector", "pages").agg(F.bool_or(F.col("text").isNull()).alias("whole"), F.collect_list("text").alias("texts"))
    hosts = seen.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("all_pages"))
    common = classes.where("whole").join(hosts, "host").where(F.col("pages") >= SUPPORT * F.col("all_pages"))
    name = F.substring_index(F.substring_index("place", ">", -1), ".", 1)
    return common.groupBy("host").agg(
        F.collect_list(F.when(name.isin(*sorted(MAIN)), F.col("place"))).alias("mains"),
        F.flatten(F.collect_list(F.when(F.col("pages") >= LEAST_PAGES, F.col("texts")))).alias("template"),
    )


def main_text(page: str, mains: list[str], template: set[int]) -> str:
    """Blocks in the places ``mains``; on a page without them, all blocks but those of the template."""
    blocks = [(place, text) for place, text in page_blocks(page) if text]
    inside = [text for place, text in blocks if any(place == main or place.startswith(main + ">") for main in mains)]
    own = inside or [text for place, text in blocks if not template or _key(place, text) not in template]
    return "\n\n".join(own or [text for _, text in blocks])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch[name].to_pylist() for name in ("html", "mains", "template")), strict=True)
        texts = [main_text(page, mains or [], set(template or [])) for page, mains, template in rows]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by two line breaks.  NULL or empty pages give an
    empty text.  Pages without a URL count as one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z][^:/]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    templates = stored(host_templates(rows), "templates")
    salted = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    joined = dealt.join(salted, ["host", "salt"], "left").select("page_id", "url", "html", "mains", "template")
    return joined.mapInArrow(_texts, "page_id long, url string, text string")
