"""Extracts the main text of web pages by removing what a site repeats on its pages.

Each page is read into blocks of text. A block knows the hashes of the element subtrees it lies in.
Subtrees that occur on many pages of a host, counted over all its pages, are the site's template,
and their blocks are deleted. Page parts that vary from page to page, such as adverts, are told by
their element or class names. Paragraphs inside the article are never taken for template, since
pages may quote each other.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpointed

TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    r"""|((?i:script|style|title|textarea|noscript|template|iframe))\b[^>]*>.*?(?:</(?i:\1)\s*>|\Z)"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[!?/][^>]*(?:>|\Z)|[a-zA-Z][^>]*\Z)""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup td th time tt u var wbr".split()
)
# A new element of these ends an open one of the same name.
SELF_ENDING = set("p li dt dd tr td th option".split())
HIDDEN = set("nav footer aside form button select menu dialog svg object canvas audio video head".split())
HIDDEN_NAMES = set(
    "ad ads advert adverts advertisement sponsored sponsor promo banner cookie cookies consent gdpr notice "
    "newsletter subscribe signup sidebar nav navbar navigation menu breadcrumb breadcrumbs footer masthead "
    "comment comments respond disqus related share sharing social popup modal pagination".split()
)
SUBTREES = set("div section ul ol dl table header figure".split()) | HIDDEN
MAIN = {"article", "main"}

BLOCKS = T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("within", T.ArrayType(T.LongType())),
    T.StructField("content", T.BooleanType()),
]))


class _Element:
    __slots__ = ("tag", "hidden", "inside", "blocks", "holds_main")

    def __init__(self, tag: str, hidden: bool, inside: bool, blocks: int):
        self.tag, self.hidden, self.inside, self.blocks, self.holds_main = tag, hidden, inside, blocks, False


def page_blocks(page: str) -> list[dict]:
    """Text blocks of a page in order: ``text``, subtree hashes ``within``, and ``content``.

    ``content`` is false for blocks in hidden parts and, if the page has an article or main
    element, for blocks outside it. Unclosed and cut-off elements end with their parent.
    """
    blocks: list[dict] = []
    pieces: list[str] = []
    stack = [_Element("", False, False, 0)]
    has_main = False

    def flush() -> None:
        if not pieces:
            return
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            top = stack[-1]
            blocks.append({"text": text, "within": [], "content": not top.hidden, "inside": top.inside})

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack[-1]
            if element.tag not in INLINE:
                flush()
            stack.pop()
            stack[-1].holds_main |= element.holds_main or element.tag in MAIN and not element.hidden
            own = blocks[element.blocks :]
            prose = element.tag == "p" and not element.inside
            if own and not element.holds_main and (element.tag in SUBTREES or prose):
                whole = element.tag + "\0" + "\0".join(block["text"] for block in own)
                key = xxhash.xxh64_intdigest(whole) - 2**63
                for block in own:
                    block["within"].append(key)

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            if tag in INLINE:
                pieces.append(" " if tag == "br" else "")
            else:
                flush()
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth is not None:
                close(depth)
            if tag in ("td", "th"):
                pieces.append(" ")
            continue
        if tag not in INLINE:
            flush()
        if tag in SELF_ENDING or tag not in INLINE:
            ends = tag if tag in SELF_ENDING else "p"
            depth = len(stack) - 1
            while depth and stack[depth].tag in INLINE and stack[depth].tag != ends:
                depth -= 1
            if depth and stack[depth].tag == ends:
                close(depth)
        top = stack[-1]
        hidden = top.hidden or tag in HIDDEN or tag == "header" and not top.inside
        if not hidden and token[4] and tag not in ("html", "body", "main"):
            names = " ".join("".join(m) for m in NAMES.findall(token[4])).lower()
            hidden = bool(names) and not HIDDEN_NAMES.isdisjoint(re.split(r"[\s_-]+", names))
        has_main |= tag in MAIN and not hidden
        stack.append(_Element(tag, hidden, top.inside or tag in MAIN, len(blocks)))
    pieces.append(page[at:])
    close(1)
    flush()
    for block in blocks:
        inside = block.pop("inside")
        block["content"] &= inside or not has_main
    return blocks


def _blocks(pages: Column) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([page_blocks(page.as_py() or "") for page in batch], pa.list_(pa.struct([
                ("text", pa.string()), ("within", pa.list_(pa.int64())), ("content", pa.bool_()),
            ])))

    return F.arrow_udf(run, BLOCKS)(pages)


def site_templates(blocks: DataFrame, least_pages: int = 5) -> DataFrame:
    """Per ``_host`` and ``_content``, the array ``_template`` of subtrees that recur on the host's pages.

    ``_content`` stands for the content of a page. A subtree counts once for pages with the same
    content, so copies of one article do not make a template. It needs ``least_pages`` pages,
    however many the host has.
    """
    subtrees = F.flatten(F.transform("_blocks", lambda b: F.transform(
        b["within"], lambda key: F.struct(key.alias("subtree"), b["content"].alias("shown"))
    )))
    seen = checkpointed(blocks.where(F.col("_host").isNotNull()).select(
        "_host", "_content", F.inline(F.array_distinct(subtrees))
    ).groupBy("_host", "_content", "subtree").agg(F.max("shown").alias("shown")))
    often = seen.groupBy("_host", "subtree").count().where(F.col("count") >= least_pages).drop("count")
    return seen.where("shown").join(often, ["_host", "subtree"]).groupBy("_host", "_content").agg(
        F.collect_list("subtree").alias("_template")
    )


def with_main_text(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``main_text`` in place of the column ``page``.

    White space inside a block is one space; blocks are joined by an empty line. The text is empty
    for NULL and for pages without content. A page without a host has no template.
    """
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    blocks = pages.withColumns({"_host": F.nullif(host, F.lit("")), "_blocks": _blocks(F.col(page))}).drop(page).withColumn(
        "_content", F.xxhash64(F.filter("_blocks", lambda b: b["content"])["text"])
    )
    kept = F.filter("_blocks", lambda b: b["content"] & ~F.coalesce(
        F.arrays_overlap(b["within"], F.col("_template")), F.lit(False)
    ))
    return blocks.join(site_templates(blocks), ["_host", "_content"], "left").withColumn(
        "main_text", F.array_join(kept["text"], "\n\n")
    ).drop("_host", "_content", "_blocks", "_template")
