"""Main text of web pages: markup first, then comparison with the page at the nearest URL.

Markup settles most lines: a page's <article> (or <main>) is its text, and
navigation, notices, adverts, forms and comments are not. Where a page marks no
article, or only a small part of its text as such, the rest of its lines are compared with those of the pages next to it
in URL order on the same host. The longest common subsequence is what the
site's template repeats, and is deleted.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import in_global_order, read_table, task_number
from stormpanel.storage import cut_lineage

# Elements whose content is never text of the page.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<(script|style|noscript|template|textarea|title|iframe|svg|"
                     r"select|object|math|canvas|audio|video)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)",
                     re.I | re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>|<[!?][^>]*>")
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|style|itemprop)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_SIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "header"}
_SIDE_WORDS = set("""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice popup
    promo related search share sharing sidebar signup social sponsor sponsored subscribe widget complementary
    contentinfo dialog""".split())
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split())
_SPACE = {"br", "td", "th", "img", "input"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLES = {"article", "main"}
_COMMENTS = {"comment", "comments", "disqus"}
_SIDE, _NEVER = 1, 2
# Elements whose end tag may be left out: the start tags that end them, and the elements that keep them open inside.
_ENDS_PARAGRAPH = set("""address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul""".split())
_CELLS = {"td", "th", "caption", "table"}
_ROWS = {"tr", "thead", "tbody", "tfoot"}
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"},
         "thead": _ROWS - {"tr"}, "tbody": _ROWS - {"tr"}, "tfoot": _ROWS - {"tr"}}
_BOUNDS = {"li": {"ul", "ol", "menu"} | _CELLS, "dt": {"dl"} | _CELLS, "dd": {"dl"} | _CELLS, "table": set(),
           **dict.fromkeys(["td", "th", "caption", *_ROWS], {"table"})}
# Marked articles with less than this part of a page's open text are taken for teasers beside the main text.
ARTICLE_SHARE = 0.25
# A neighbour that shares more than this part of a page's open text is a copy of it and says nothing of the template.
COPY_SHARE = 0.8
BLOCKS = "page_id string, url string, host string, path string, article array<string>, open array<string>"


def page_blocks(source: str) -> tuple[list[str], list[str]]:
    """A page's text blocks: those in marked articles, or all that no markup rules out if articles hold little of them."""
    source = _HIDDEN.sub("", source)
    tags = list(_TAG.finditer(source))
    skipped = _side_elements(source, tags)
    blocks: list[tuple[bool, str]] = []
    words: list[str] = []
    article_end = -1  # the tag that ends the outermost open article

    def close(k: int) -> None:
        if block := " ".join(html.unescape("".join(words)).split()):
            blocks.append((k <= article_end, block))
        words.clear()

    k = at = 0
    while k < len(tags):
        tag = tags[k]
        words.append(source[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in _SPACE:
            words.append(" ")
        elif name and name not in _INLINE:
            close(k)
        end, side = skipped.get(k, (0, False))
        if side:
            k, at = end, tags[end].start() if end < len(tags) else len(source)
            continue
        article_end = max(article_end, end)
        k += 1
    words.append(source[at:])
    close(len(tags))
    article = [x for inside, x in blocks if inside]
    if article and sum(map(len, article)) >= ARTICLE_SHARE * sum(len(x) for _, x in blocks):
        return article, []
    return [], [x for _, x in blocks]


def _side_elements(source: str, tags: list[re.Match]) -> dict[int, tuple[int, bool]]:
    """Start tags of articles (False) and of elements to skip (True), with the number of the tag that ends each.

    An element ends at its end tag, where HTML closes it without one, or with the element around it. No element
    around the main article is skipped: that is the one with most text of its own, hidden ones and comments aside.
    """
    found: dict[int, tuple[int, bool]] = {}
    sizes: dict[int, int] = {}
    around: dict[int, list[int]] = {}
    # Open elements: start tag, name, kind, the article that their text counts for, if any, and if they are in one.
    stack: list[tuple[int, str, int, int | None, bool]] = []

    def end(depth: int, k: int, last: int | None = None) -> None:
        for start, name, kind, *_ in stack[depth:last]:
            if kind or name in _ARTICLES:
                found[start] = k, kind > 0
        del stack[depth:last]

    def innermost(names: set[str], bounds: set[str]) -> int | None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][1] in names:
                return depth
            if stack[depth][1] in bounds:
                return None
        return None

    at = 0
    for k, tag in enumerate(tags):
        if stack and (owner := stack[-1][3]) is not None:
            sizes[owner] += len(source[at:tag.start()].strip())
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in ("", "html", "body") or name in _VOID and name != "hr":
            continue
        if tag[1]:
            alone = name in _INLINE or name == "form"  # ends by itself, whatever is open in it
            depth = innermost({name}, set() if alone else _BOUNDS.get(name, _CELLS))
            if depth is None:
                continue
            if alone:
                end(depth, k, depth + 1)
            elif name in _ARTICLES or stack[depth][2] or not any(x[1] in _ARTICLES for x in stack[depth:]):
                end(depth, k)  # a stray end tag doesn't end the article in which it stands
            continue
        if name in _ENDS_PARAGRAPH and (depth := innermost({"p"}, _CELLS)) is not None:
            end(depth, k)
        if name in _ENDS and (depth := innermost(_ENDS[name], _BOUNDS[name])) is not None:
            end(depth, k)
        if name == "hr" or tag[3].endswith("/") and name not in _ARTICLES:
            continue
        owner, inside = stack[-1][3:] if stack else (None, False)
        if name in _ARTICLES:
            kind, inside = 0, True
            if not any(x[2] == _NEVER for x in stack):
                owner, sizes[k], around[k] = k, 0, [x[0] for x in stack if x[2]]
        else:
            kind = _is_side(name, tag[3], inside)
            owner = None if kind else owner
        stack.append((k, name, kind, owner, inside))
    end(0, len(tags))
    if sizes:
        for k in around[max(sizes, key=sizes.get)]:
            del found[k]
    return found


def _is_side(name: str, attributes: str, in_article: bool) -> int:
    """0 for text of the page, _SIDE for what stands beside it, _NEVER for hidden elements and lists of comments."""
    side = _SIDE if name in _SIDE_TAGS and not (name == "header" and in_article) else 0
    if "=" not in attributes and "hidden" not in attributes:
        return side
    for key, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        if key.lower() == "hidden" or key.lower() == "style" and re.search(r"display\s*:\s*none", value):
            return _NEVER
        if key.lower() in ("class", "id", "role"):
            for label in value.split():
                if label in _COMMENTS:
                    return _NEVER
                found = set(re.split(r"[-_]+", label))
                if (listed := found & _SIDE_WORDS) and not (listed <= {"header", "footer"} and found & _ARTICLE_WORDS):
                    side = _SIDE
    return side


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in `a` of a longest common subsequence of lines with `b`.

    Rows of the length table are bit sets in integers, so that a row costs as many machine words as b has lines / 64.
    """
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, [full]
    for line in a:  # a zero bit at j: the length grows between the first j and the first j + 1 lines of b
        match = row & where.get(line, 0)
        row = (row + match | row - match) & full
        rows.append(row)
    length = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
    i, j, found = len(a), len(b), set()
    left = length(i, j)
    while left:
        while length(i - 1, j) == left:
            i -= 1
        while length(i, j - 1) == left:
            j -= 1
        i, j, left = i - 1, j - 1, left - 1
        found.add(i)
    return found


def own_lines(lines: list[str], neighbours: list[list[str]]) -> list[str]:
    """`lines` without those that the nearest neighbour that isn't a copy shares."""
    total = sum(map(len, lines))
    for other in neighbours:
        shared = shared_lines(lines, other)
        if sum(len(lines[i]) for i in shared) <= COPY_SHARE * total:
            return [x for i, x in enumerate(lines) if i not in shared]
    return lines


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of `pages` (page_id, url, html): page_id, url, text; blocks are joined by a blank line.

    Null or empty html, and pages of nothing but navigation, give an empty text. Pages without a url form a host of
    their own. Repeated pages don't delete each other's text.
    """
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                found = [page_blocks(x or "") for x in part["html"]]
                yield part.drop(columns="html").assign(article=[x[0] for x in found], open=[x[1] for x in found])

    url = F.coalesce("url", F.lit(""))
    split = pages.select(F.col("page_id").cast("string"), "url",
                         F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"),
                         F.regexp_extract(url, r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"),
                         "html").mapInPandas(blocks, BLOCKS)
    marked = "size(open) = 0"
    split = cut_lineage(split)
    ordered = cut_lineage(in_global_order(split.where(f"NOT {marked}").select("host", "path", "page_id", "url", "open"),
                                          "host", "path", "page_id"))

    def edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for frame in frames:
            if len(frame):
                first = frame.iloc[:1] if first is None else first
                last = frame.iloc[-1:]
        if first is not None:
            yield pd.concat([first, last])[["host", "open"]].assign(part=task_number(), last=[False, True])

    # Two pages of each partition, so that pages at its ends have both neighbours.
    ends = {(x["part"], x["last"]): (x["host"], list(x["open"]))
            for x in ordered.mapInPandas(edges, "host string, open array<string>, part int, last boolean").collect()}
    parts = sorted({part for part, _ in ends})
    around = {p: (ends.get((parts[i - 1], True)) if i else None, ends.get((parts[i + 1], False))
                  if i + 1 < len(parts) else None) for i, p in enumerate(parts)}

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for frame in frames:
                for x in frame.itertuples(index=False):
                    yield x.page_id, x.url, x.host, list(x.open)

        before, after = around.get(task_number(), (None, None))
        waiting = None
        for row in _then_none(rows()):
            if waiting is not None:
                page_id, url, host, lines = waiting
                beside = [(None, None, *after) if row is None and after else row, before]
                near = [x[-1] for x in beside if x and x[-2] == host]
                yield pd.DataFrame({"page_id": [page_id], "url": [url], "text": ["\n\n".join(own_lines(lines, near))]})
                before = host, lines
            waiting = row

    return split.where(marked).select("page_id", "url", F.array_join("article", "\n\n").alias("text")) \
        .union(ordered.mapInPandas(compare, "page_id string, url string, text string")) \
        .withColumn("page_id", F.col("page_id").cast("long"))


def _then_none(rows: Iterator[tuple]) -> Iterator[tuple | None]:
    yield from rows
    yield None


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every landed page, with its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
