"""Main text of web pages: a page becomes a flat list of text blocks, and a decision tree keeps or drops each.

A block is the text between two block-level tags.  The tree sees the block's word
count and link density, those of the blocks before and after it, and which kind of
part the markup says it stands in (article, menu, advert, comments and so on).  It is
grown from the small labelled table in ``block_examples``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.block_examples import LABELLED_PAGES
from starhouse.llm.decision_tree import DecisionTree

# Tags whose content is never shown as running text.
HIDDEN = frozenset("script style head template noscript svg math iframe object canvas select textarea button".split())
# Tags that stay inside a line of text; every other tag ends the block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Tags without content; they never open a part of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Parts of a page, told by tag name or by a word of the tag's class, id or role.
PART_TAGS = {"article": "article", "main": "article", "nav": "menu", "menu": "menu", "header": "frame",
             "footer": "frame", "aside": "aside", "form": "aside", "dialog": "aside", "search": "aside"}
PART_WORDS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs tags share sharing social",
    "frame": "header footer masthead banner contentinfo copyright legal topbar",
    "aside": "aside sidebar complementary ad ads advert adverts advertisement advertising sponsor sponsored promo "
             "promotion cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup "
             "login form search related recommended recommendations widget",
    "comments": "comment comments disqus replies respond reactions",
}
_PART_OF_WORD = {word: part for part, words in PART_WORDS.items() for word in words.split()}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*>", re.DOTALL)
_NAMING = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
# First words of class names that tell what a part contains or lacks, not what it is.
_ABOUT_CONTENT = ("has", "with", "no", "without")
# Tags that end an open one of the same name; an open paragraph is ended by every tag that starts a block.
REPEATABLE = frozenset("li dt dd td th tr option".split())

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "article", "menu", "frame", "aside", "comments")


def _part(tag: str, attributes: str) -> str | None:
    if tag in PART_TAGS:
        part = PART_TAGS[tag]
    else:
        part = None
    if attributes and tag not in ("html", "body", "main"):
        for name, value in _NAMING.findall(attributes):
            if name.lower() in ("hidden", "aria-hidden"):
                if value.strip("\"'").lower() != "false":
                    return "hidden"
                continue
            for label in re.sub(r"([a-z])([A-Z])", r"\1-\2", value.strip("\"'")).lower().split():
                # A compound name says what a part is with its last word: a site-footer is a footer.
                words = _WORD.findall(label)
                named = _PART_OF_WORD.get(words[-1]) if words and words[0] not in _ABOUT_CONTENT else None
                if named and (tag != "article" or named == "comments"):
                    return named
    return part


def text_blocks(page: str) -> list[tuple[str, int, str]]:
    """Blocks of a page in order: text, number of words inside links, and the innermost part the block stands in.

    An article inside comments is one of them, and nothing shows inside a hidden part.
    """
    blocks: list[tuple[str, int, str]] = []
    open_parts: list[tuple[str, str]] = []
    open_tags: Counter = Counter()
    pieces: list[str] = []
    linked = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append((text, linked, current()))
        linked = 0

    def current() -> str:
        return open_parts[-1][1] if open_parts else ""

    def close_part(depth: int) -> None:
        for name, _ in open_parts[depth:]:
            open_tags[name] -= 1
        del open_parts[depth:]

    position = 0
    while True:
        token = _TOKEN.search(page, position)
        if current() == "hidden":
            raw = ""
        else:
            raw = page[position: token.start() if token else len(page)]
        if raw:
            text = html.unescape(raw)
            pieces.append(text)
            if in_link:
                linked += len(text.split())
        if token is None:
            break
        position = token.end()
        if token.group(2) is None:
            continue
        closing, tag, attributes = token.group(1), token.group(2).lower(), token.group(3)
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            pieces.append(" ")
        if tag == "a":
            in_link = not closing
        if closing:
            if open_tags[tag]:
                close_part(next(depth for depth in range(len(open_parts) - 1, -1, -1) if open_parts[depth][0] == tag))
            continue
        if open_parts and tag not in INLINE and open_parts[-1][0] in ({"p", tag} if tag in REPEATABLE else {"p"}):
            close_part(len(open_parts) - 1)
        if tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, position)
            position = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            part = _part(tag, attributes)
            # Plain containers are kept too, so that their end tag does not close an outer part.
            if part or tag not in INLINE and tag not in ("p", "li", "td", "tr", "th", "dt", "dd"):
                outer = current()
                stays = outer == "hidden" or outer == "comments" and part == "article"
                open_parts.append((tag, outer if stays or not part else part))
                open_tags[tag] += 1
    close_block()
    return blocks


def block_features(blocks: list[tuple[str, int, str]]) -> np.ndarray:
    """One row of ``FEATURES`` per block."""
    rows = np.zeros((len(blocks), len(FEATURES)))
    for row, (text, linked, part) in zip(rows, blocks):
        words = len(text.split())
        row[0], row[1] = words, min(1.0, linked / words)
        row[6:] = [name == part for name in FEATURES[6:]]
    rows[1:, 2:4] = rows[:-1, 0:2]
    rows[:-1, 4:6] = rows[1:, 0:2]
    return rows


@lru_cache(maxsize=1)
def block_classifier() -> DecisionTree:
    """The tree grown from the labelled pages."""
    rows, labels = [], []
    for fragments in LABELLED_PAGES:
        for fragment_end in range(len(fragments)):
            before = len(text_blocks("".join(markup for markup, _ in fragments[:fragment_end])))
            after = len(text_blocks("".join(markup for markup, _ in fragments[: fragment_end + 1])))
            labels += [fragments[fragment_end][1]] * (after - before)
        rows.append(block_features(text_blocks("".join(markup for markup, _ in fragments))))
    return DecisionTree.grow(np.vstack(rows), np.array(labels, dtype=bool))


def main_text(page: str | None, tree: DecisionTree) -> str:
    """Main text of one page, one line per kept block."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    kept = tree.predict(block_features(blocks))
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    White space inside a block becomes one space, and blocks are joined by a line feed.
    A page whose html is null, empty or holds no main text gets an empty text.  Repeated
    rows give repeated results; other columns are ignored.
    """
    tree = block_classifier()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
