"""Main text of web pages, by deducing the template that the pages of a host share."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import map_batches, saved

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*+>""", re.I | re.S | re.X)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary
    table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("hr".split())
#: Elements of which a new one ends an open one.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
AROUND = frozenset("head title nav header footer aside form menu select option dialog fieldset".split())
#: Whole classes, ids and roles of such elements. Parts of names say nothing: has-comments is a class of articles.
AROUND_NAMES = frozenset("""ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies cookie-banner cookie-consent cookie-notice disclaimer footer
    global-nav header login main-menu main-nav menu nav navbar navigation newsletter notice notices page-footer
    page-header pager pagination popup promo promotion related related-articles related-posts search search-form share
    share-buttons sharing sidebar site-footer site-header site-nav social social-links social-share sponsor sponsored
    subscribe top-nav widget widget-area""".split())
COMMENTS = frozenset("comment comments comment-list comments-area comments-section replies".split())
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOTS = MAIN | {"html", "body"}
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
LEAST_PAGES = 2


def blocks_of(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order, each with the labels of its elements from the outermost on.

    A label is the tag with its classes, role and id, the latter after a #. Inline tags don't end a block, and scripts, styles and
    comments vanish.
    """
    path: list[tuple[str, str]] = []
    found: list[tuple[tuple[str, ...], str]] = []
    held: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((tuple(label for _, label in path), text))

    at = 0
    for token in TOKEN.finditer(page):
        held.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if token[2]:
            if any(t == tag for t, _ in path):
                while path.pop()[0] != tag:
                    pass
            continue
        while path and path[-1][0] in SELF_ENDING.get(tag, ()):
            path.pop()
        if tag not in VOID:
            names = ["#" * (kind.lower() == "id") + name for kind, a, b, c in NAMES.findall(token[4] or "")
                     for name in (a or b or c).lower().split()]
            path.append((tag, " ".join([tag, *names])))
    held.append(page[at:])
    flush()
    return found


@lru_cache(maxsize=100_000)
def named(label: str, names: frozenset[str], ids: bool = True) -> bool:
    return any((name.removeprefix("#") if ids else name) in names for name in label.split(" ")[1:])


def around(label: str, ids: bool = True) -> bool:
    """Whether an element holds what surrounds the main text, by its tag, class, role or, with ``ids``, its id."""
    return label.split(" ")[0] in AROUND or named(label, AROUND_NAMES, ids) or named(label, COMMENTS, ids)


def surroundings(path: tuple[str, ...]) -> bool:
    """Whether a block of a page without an article stands in its surroundings; names of whole pages don't count."""
    return any(around(label) for label in path if label.split(" ")[0] not in ROOTS)


def in_article(path: tuple[str, ...]) -> bool:
    """Whether a block stands in an element marked as main text, with nothing of the surroundings in between.

    The names of the main element and its article don't count, nor do ids inside it, which are the targets of links to its
    sections. A heading in a header of the article is its title. Articles in a list of comments are comments.
    """
    tags = [label.split(" ")[0] for label in path]
    first = next((i for i, tag in enumerate(tags) if tag in MAIN), None)
    if first is None:
        return False
    article = tags.index("article") if "article" in tags else first
    title = tags[-1] in HEADINGS
    return not any(around(label, ids=False) and not (title and label == "header" and "article" in tags[:i])
                   for i, label in enumerate(path) if i > first and i != article) and not any(
        named(label, COMMENTS) for label in path[:first] if label.split(" ")[0] not in ROOTS)


def section_ends(paths: list[tuple[str, ...]]) -> list[int]:
    """For each block, the place of the last block behind it in the element that holds it."""
    ends = [0] * len(paths)
    open_: list[int] = []
    for at, path in enumerate([*paths, None]):
        while open_ and (path is None or path[:len(paths[open_[-1]]) - 1] != paths[open_[-1]][:-1]):
            ends[open_.pop()] = at - 1
        open_.append(at)
    return ends


def in_slots(blocks: list[dict], template: set[int], article: bool) -> list[str]:
    """The texts of a page that the template doesn't explain.

    Articles share headings as well as closing lines. In an article, text of the template therefore stays if a slot
    follows it in the same element.
    """
    kept, slot = [], len(blocks)
    for at in range(len(blocks) - 1, -1, -1):
        block = blocks[at]
        if block["token"] not in template:
            slot = at
        elif not article or slot > block["until"]:
            continue
        kept.append(block["text"])
    return kept[::-1]


def token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``(page_id, url, text)`` with the main text of every whole page.

    The tokens of a page are its element paths and its text blocks in their elements. Tokens that occur equally
    often in the same pages of a host form an equivalence class. A class of several tokens that at least two pages
    and half of the host's pages share is valid, and the valid classes nest into the host's template: elements
    with the text that always fills them. Everything else stands in slots. Pages of a host with the same main text
    count as one page, so that copies of a page never make its text a template.

    Main text is the text in slots, in pages with an article element only what that element holds, and there also
    text of the template that slots follow, such as common headings. Menus,
    headers, footers, sidebars, forms, notices, adverts and comments are left out by the tags and names of their
    elements, and scripts, styles and markup always. Blocks are joined by a newline. A null or empty page has an
    empty text, pages without a host share one template, repeated rows stay, and other columns are left out.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(f"`{url_col}`"), HOST, 1), F.lit("")))
    rows = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"), host.alias("host"),
                        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    block_type = pa.list_(pa.struct([("token", pa.int64()), ("until", pa.int32()), ("text", pa.string())]))
    count_type = pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int32())]))

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        contents, articles, blocks, tokens = [], [], [], []
        for page in batch.column(3).to_pylist():
            found = blocks_of(page)
            article = any(in_article(path) for path, _ in found)
            counts = Counter(t for path, text in found for t in (token(*path), token(*path, "", text)))
            main = [(path, text) for path, text in found
                    if (in_article(path) if article else not surroundings(path))]
            contents.append(token(*(text for _, text in main)))
            articles.append(article)
            blocks.append([{"token": token(*path, "", text), "until": until, "text": text}
                           for (path, text), until in zip(main, section_ends([path for path, _ in main]))])
            tokens.append([{"token": t, "n": n} for t, n in counts.items()])
        return pa.record_batch([batch.column(0), batch.column(1), batch.column(2), pa.array(contents, pa.int64()),
                                pa.array(articles, pa.bool_()), pa.array(blocks, block_type), pa.array(tokens, count_type)],
                               names=["page_id", "url", "host", "content", "article", "blocks", "tokens"])

    parsed = saved(map_batches(rows, parse, f"page_id {id_type}, url string, host string, content long, article "
                               "boolean, blocks array<struct<token:long,until:int,text:string>>, "
                               "tokens array<struct<token:long,n:int>>"), "pages")
    distinct = parsed.groupBy("host", "content").agg(F.min("tokens").alias("tokens"))
    sizes = parsed.groupBy("host").agg(F.count_distinct("content").alias("host_pages"))
    # the sum of hashes of (page, count) stands for a token's occurrence vector over the pages of its host
    vectors = distinct.select("host", "content", F.inline("tokens")).groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.xxhash64("content", "n").cast("decimal(38,0)")).alias("vector"))
    classes = vectors.where(F.col("pages") >= LEAST_PAGES).join(sizes, "host").where(
        "2 * pages >= host_pages").groupBy("host", "pages", "vector").agg(F.collect_list("token").alias("members"))
    template = saved(classes.where(F.size("members") > 1).groupBy("host").agg(
        F.flatten(F.collect_list("members")).alias("template")), "templates")

    def fill(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = ["\n".join(in_slots(blocks, set(template or ()), article)) for article, blocks, template in zip(
            *(batch.column(name).to_pylist() for name in ("article", "blocks", "template")))]
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                               names=["page_id", "url", "text"])

    placed = parsed.join(template, "host", "left").select("page_id", "url", "article", "blocks", "template")
    return map_batches(placed, fill, f"page_id {id_type}, url string, text string")
