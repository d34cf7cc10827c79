"""Main text extraction from HTML using two-pass, rule-based boilerplate removal.

A page is split into blocks at block-level tags. The first pass classifies each block independently by length, link
density, stop word density and the page region indicated by the markup. Short and borderline blocks are left undecided.
The second pass labels them based on the nearest decided blocks on either side.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import map_last_column
from farehouse.llm.documents import text_or_empty
from farehouse.llm.stop_words import STOP_WORDS

# Page regions inferred from the markup, and block labels assigned by the two passes.
UNMARKED, MAIN, ARTICLE, FORM, ARTICLE_HEADER, FURNITURE, HIDDEN = range(7)
GOOD = "good"
BAD = "bad"
BORDERLINE = "borderline"
UNCLEAR = "unclear"
_ARTICLE_REGIONS = (MAIN, ARTICLE, ARTICLE_HEADER)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tag names, grouped by role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hr html legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dd dt li p pre".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# ARIA roles and class or id keywords that indicate boilerplate around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# Class names that begin with these words describe a page's layout or topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions of characters or words."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.5
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: Set[str] = STOP_WORDS


class _Element(NamedTuple):
    """An open element and its inherited context: the enclosing block, and that block's page region and parent."""

    name: str
    place: int
    block: str
    block_number: int
    parent_number: int
    is_unread: bool = False


class _Block(NamedTuple):
    text: str
    link_density: float
    element: _Element


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    *,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Replace each page's HTML with its main text: the `GOOD` blocks in page order, one per line. Does not shuffle.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null HTML and
    boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis. All rows and
    other columns pass through, except that an existing `text_col` column is replaced. Empty input returns no rows.
    """

    def extract_batch(sources: pa.Array) -> list[list[str]]:
        return [[extract_page_text(source, rules) for source in sources.to_pylist()]]

    passthrough_cols = [
        name
        for name in pages.columns
        if name.lower() not in (html_col.lower(), text_col.lower())
    ]
    packed_pages = pages.select(
        F.struct("*").alias("row"),
        F.make_valid_utf8(text_or_empty(pages, html_col)).alias("html"),
    )
    aliased_pages = packed_pages.select(
        *(F.col("row")[name].alias(f"c{i}") for i, name in enumerate(passthrough_cols)),
        "html",
    )
    return map_last_column(aliased_pages, extract_batch, "text string").toDF(
        *passthrough_cols, text_col
    )


def extract_page_text(source: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks = _parse_blocks(source)
    labels = _propagate_labels(blocks, _classify_blocks(blocks, rules))
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def _classify_blocks(blocks: list[_Block], rules: BlockRules) -> list[str]:
    labels = [_classify_block(block, rules) for block in blocks]
    title_indices = {
        index
        for index, block in enumerate(blocks)
        if block.element.block == "h1" and _in_article(block)
    }
    for regions in ((ARTICLE, ARTICLE_HEADER), _ARTICLE_REGIONS):
        region_indices = {
            index
            for index, block in enumerate(blocks)
            if block.element.place in regions and labels[index] != BAD
        }
        body_indices = {
            index
            for index in region_indices
            if blocks[index].element.place != ARTICLE_HEADER
        }
        # Prefer the narrowest content region, unless it has only fragments (e.g. teasers) and the prose is outside it.
        if body_indices and (
            GOOD not in labels
            or region_indices & title_indices
            or any(labels[index] != UNCLEAR for index in body_indices)
        ):
            return [
                label if index in region_indices or index in title_indices else BAD
                for index, label in enumerate(labels)
            ]
        for index in body_indices:
            labels[index] = BAD
    candidate_indices = [index for index, label in enumerate(labels) if label != BAD]
    if candidate_indices and GOOD not in labels:
        labels[
            max(
                candidate_indices,
                key=lambda i: (
                    blocks[i].element.block in _PROSE_TAGS,
                    len(blocks[i].text),
                ),
            )
        ] = GOOD
    return labels


def _classify_block(block: _Block, rules: BlockRules) -> str:
    region = block.element.place
    tag = block.element.block
    if region == FURNITURE or region == ARTICLE_HEADER and tag not in _HEADING_TAGS:
        return BAD
    if block.link_density > rules.max_link_density and not (
        _in_article(block) and tag == "h1"
    ):
        return BAD
    if not _in_article(block) and block.text.startswith(("©", "Copyright ©")):
        return BAD
    if len(block.text) < rules.short_length:
        return UNCLEAR
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density or _in_article(block):
        return BORDERLINE
    # Code and unsupported languages also have few stop words. Inside prose tags, defer to the neighbouring blocks.
    return UNCLEAR if tag in _PROSE_TAGS else BAD


def _propagate_labels(blocks: list[_Block], labels: list[str]) -> list[str]:
    """Resolve undecided blocks: `GOOD` requires good neighbours on both sides, or on one side if they appear related."""
    indices = range(len(blocks))
    prev_good = _find_good_neighbours(blocks, labels, indices)
    next_good = _find_good_neighbours(blocks, labels, indices[::-1])
    resolved_labels = list(labels)
    for index, block in enumerate(blocks):
        if labels[index] in (BORDERLINE, UNCLEAR):
            good_neighbours, element = [
                side[index] for side in (prev_good, next_good) if index in side
            ], block.element
            is_sibling = any(
                neighbour.element.parent_number == element.parent_number
                for neighbour in good_neighbours
            )
            relatedness_score = (
                (labels[index] == BORDERLINE)
                + is_sibling
                + (element.block in _PROSE_TAGS)
            )
            is_related = relatedness_score >= 2 or (
                element.block in _HEADING_TAGS and index in next_good
            )
            resolved_labels[index] = (
                GOOD if len(good_neighbours) >= (1 if is_related else 2) else BAD
            )
    return resolved_labels


def _find_good_neighbours(
    blocks: list[_Block], labels: list[str], scan_order: range
) -> dict[int, _Block]:
    """Map each block index to the nearest preceding decided block in `scan_order`, if that block is `GOOD`.

    The page boundary counts as `BAD`. Within an article, the article boundary counts as `GOOD` and embedded
    boilerplate such as ads is skipped.
    """
    neighbours = {}
    nearest = None
    nearest_in_article = None
    for index in scan_order:
        block = blocks[index]
        if neighbour := (
            (nearest_in_article or block) if _in_article(block) else nearest
        ):
            neighbours[index] = neighbour
        if labels[index] == GOOD:
            nearest = nearest_in_article = block
        elif labels[index] == BAD:
            nearest = None
    return neighbours


def _in_article(block: _Block) -> bool:
    return block.element.place in _ARTICLE_REGIONS


def _parse_blocks(source: str) -> list[_Block]:
    blocks: list[_Block] = []
    stack = [_Element("", UNMARKED, "", 0, 0)]
    open_counts = Counter()
    text_buffer: list[str] = []
    link_buffer: list[str] = []

    def flush_block() -> None:
        if text := " ".join("".join(text_buffer).split()):
            element = (
                stack[-1]._replace(place=FURNITURE)
                if stack[-1].place == FORM
                else stack[-1]
            )
            blocks.append(
                _Block(
                    text,
                    len(" ".join("".join(link_buffer).split())) / len(text),
                    element,
                )
            )
        text_buffer.clear()
        link_buffer.clear()

    def close_element(tag: str) -> None:
        while True:
            if (
                text_buffer
                and stack[-1].name in _BLOCK_TAGS
                and not stack[-1].is_unread
            ):
                flush_block()
            open_counts[closed_tag := stack.pop().name] -= 1
            if closed_tag == tag:
                return

    parts = [*_MARKUP.split(source), None, None, None, None]
    after_break = False
    for tag_number, (text, closing_slash, tag, attributes) in enumerate(
        zip(parts[::5], parts[2::5], parts[3::5], parts[4::5]), 1
    ):
        if text and not stack[-1].is_unread:
            text_buffer.append(
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            after_break = after_break and text.isspace()
            if open_counts["a"]:
                link_buffer.append(text_buffer[-1])
        if not tag:
            continue
        tag = tag.lower()
        if (
            text_buffer
            and (tag in _BLOCK_TAGS or tag == "br" and after_break)
            and not stack[-1].is_unread
        ):
            flush_block()
        if tag == "br":
            text_buffer.append(" ")
            after_break = True
        elif closing_slash:
            if open_counts[tag]:
                close_element(tag)
        else:
            if (
                tag == "a"
                and open_counts["a"]
                or tag in _BLOCK_TAGS
                and open_counts["p"]
            ):
                close_element("a" if tag == "a" else "p")
            if stack[-1].block in _CLOSED_BY_SIBLING.get(tag, ()):
                close_element(stack[-1].block)
            if _has_content(tag, attributes):
                stack.append(
                    _open_element(
                        tag,
                        attributes,
                        tag_number,
                        stack[-1],
                        in_code=open_counts["pre"] + open_counts["code"] > 0,
                    )
                )
                open_counts[tag] += 1
    flush_block()
    return blocks


def _has_content(tag: str, attributes: str) -> bool:
    """Return whether a start tag opens an element the parser should track. An anchor without `href` is not a link."""
    if tag == "a":
        return "href" in attributes.lower()
    return tag not in _VOID_TAGS and (
        tag in _BLOCK_TAGS or not attributes.endswith("/")
    )


def _open_element(
    tag: str, attributes: str, tag_number: int, parent: _Element, in_code: bool
) -> _Element:
    parsed_attrs = (
        {}
        if tag == "a" or in_code
        else {k: v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes.lower())}
    )
    region = (
        parent.place
        if tag in ("html", "body")
        else _classify_region(tag, parsed_attrs, parent.place)
    )
    if tag in _BLOCK_TAGS and not (parent.is_unread or region == HIDDEN):
        return _Element(tag, region, tag, tag_number, parent.block_number)
    return parent._replace(
        name=tag, is_unread=parent.is_unread or region > max(parent.place, FORM)
    )


def _classify_region(tag: str, parsed_attrs: dict[str, str], parent_region: int) -> int:
    if (
        tag in _IGNORED_TAGS
        or "hidden" in parsed_attrs
        or _INVISIBLE.search(parsed_attrs.get("style", ""))
    ):
        return HIDDEN
    if parsed_attrs.get("itemprop") == "articlebody":
        return ARTICLE
    if tag == "main" or parsed_attrs.get("role") == "main":
        return MAIN
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    for attr_token in (
        " ".join(parsed_attrs.get(key, "") for key in ("class", "id", "role")).split()
        if parsed_attrs
        else ()
    ):
        words = re.findall("[a-z]+", attr_token)
        if not _MODIFIER_KEYWORDS.intersection(words[:-1]):
            boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(words)
    if boilerplate_markers:
        return (
            ARTICLE_HEADER
            if boilerplate_markers == {"header"} and parent_region in _ARTICLE_REGIONS
            else FURNITURE
        )
    if tag == "form":
        # Some sites wrap the whole page in a form, so an article nested in one still counts as content.
        return FORM if parent_region == UNMARKED else FURNITURE
    return (
        ARTICLE
        if tag == "article" and parent_region in (UNMARKED, MAIN, FORM)
        else parent_region
    )
