"""Parse a web page into a sequence of leaf text blocks and compute their feature vectors.

Like a browser, the parser is lenient: it infers missing end tags and ignores unmatched ones. It
runs in time linear in the page size, regardless of nesting depth.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bounceback.llm.arrays import top_bits
from bounceback.llm.texts import Words

# HTML elements grouped by layout behaviour.
_BLOCK_TAGS = """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol p pre
    section summary table td th tr ul
""".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set("audio canvas datalist object select svg template video".split())

# Maps a start tag to the open elements it implicitly closes when it appears directly inside them.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names and class, id and role keywords that indicate main content or boilerplate.
CONTENT_HINTS = "article content entry main post story".split()
BOILERPLATE_HINTS = """
    ad advert advertisement advertising alert aside banner bottom breadcrumb button comment
    complementary consent contentinfo cookie copyright dialog discussion foot footer form gdpr
    header label legal login masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo recommended related reply respond response search share side sidebar signup social
    sponsor sponsored subscribe teaser toolbar topbar widget
""".split()

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# A tag path is a bitmask: each known name has its own bit, and other names hash into the rest.
_PATH_BITS = 120
_TAG_AND_HINT_NAMES = list(
    dict.fromkeys([*_BLOCK_TAGS, *CONTENT_HINTS, *BOILERPLATE_HINTS])
)
_BIT_BY_NAME = {name: 1 << i for i, name in enumerate(_TAG_AND_HINT_NAMES)}
_BLOCK_TAG_SET = set(_BLOCK_TAGS)
_CONTENT_MASK = sum(_BIT_BY_NAME[name] for name in CONTENT_HINTS)
_BOILERPLATE_MASK = sum(_BIT_BY_NAME[name] for name in BOILERPLATE_HINTS)

_WORD_HASH_BITS = 7
_NUM_LAYOUT_FEATURES = 14


@dataclass(slots=True, eq=False)
class Box:
    """A block-level element.

    ``path`` is the bitmask of all names from the root to this element, and ``hint`` is the bitmask
    of the nearest hints. ``chars`` counts non-link characters in the element and its direct children.
    """

    tag: str
    parent: "Box | None"
    depth: int
    path: int
    hint: int
    chars: int = 0

    @property
    def outer(self) -> "Box":
        """The parent box, or the box itself if it is the root."""
        return self.parent or self


class Block(NamedTuple):
    """A run of text uninterrupted by block-level elements.

    ``fork`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    box: Box
    link_share: float
    fork: int


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._box = Box("body", None, 0, 0, 0)
        # Stack of open elements as (tag, opened inside hidden content), and their enclosing boxes by tag.
        self._open: list[tuple[str, bool]] = []
        self._opened_in: defaultdict[str, list[Box]] = defaultdict(list)
        self._is_unseen = self._in_link = self._after_break = False
        self._pieces: list[str] = []
        self._link_chars = self._fork = 0

    def text(self, fragment: str) -> None:
        if not self._is_unseen:
            self._pieces.append(
                fragment := unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", fragment))
            )
            self._after_break &= fragment.isspace()
            if self._in_link:
                self._link_chars += len(fragment.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag == "a":
            self._in_link = not attributes or "href" in attributes.lower()
        elif tag in _BLOCK_TAG_SET:
            self.end("p")
            while self._box.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(self._box.tag)
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        self._open.append((tag, self._is_unseen))
        self._opened_in[tag].append(parent := self._box)
        name_bits, is_hidden = (
            _parse_attributes(attributes) if attributes else (0, False)
        )
        self._is_unseen |= is_hidden or tag in _NON_TEXT_TAGS
        if tag in _BLOCK_TAG_SET and tag != "body":
            name_bits |= _BIT_BY_NAME[tag]
            hint = name_bits & (_CONTENT_MASK | _BOILERPLATE_MASK) or parent.hint
            self._box = Box(
                tag, parent, parent.depth + 1, parent.path | name_bits, hint
            )

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. Inline end tags never close a block-level element."""
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAG_SET:
            self.finish_block()
        elif tag not in _NON_TEXT_TAGS and self._opened_in[tag][-1:] != [self._box]:
            return
        closed_tag = None
        while closed_tag != tag and self._opened_in[tag]:
            closed_tag, self._is_unseen = self._open.pop()
            self._in_link &= closed_tag != "a"
            if (parent := self._opened_in[closed_tag].pop()) is not self._box:
                self.finish_block()
                self._box, self._fork = parent, min(self._fork, parent.depth)

    def finish_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            box = self._box
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, box, link_chars / len(text), self._fork))
            self._fork = box.depth
            for container in {box, box.outer}:
                container.chars += len(text) - link_chars
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.finish_block()
        self.text(" ")
        self._after_break = True


def read_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = iter(_MARKUP_PATTERN.split(html))
    parser.text(next(parts))
    for _, slash, tag, attributes, text in zip(*[parts] * 5, strict=True):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.finish_block()
    return parser.blocks


def infer_content_labels(blocks: Sequence[Block]) -> np.ndarray:
    """Label each block from markup hints: 1 for content, 0 for boilerplate, NaN if missing or ambiguous.

    Hints are used only if the page has at least one content hint, and content hints are trusted
    only inside the container with the most text.
    """
    is_content = np.array(
        [bool(block.box.path & _CONTENT_MASK) for block in blocks], bool
    )
    is_boilerplate = np.array(
        [bool(block.box.path & _BOILERPLATE_MASK) for block in blocks], bool
    )
    is_trusted = np.where(
        is_content,
        np.isin(range(len(blocks)), _find_main_container(blocks)[1]),
        is_content.any(),
    )
    return np.where(is_trusted & (is_content != is_boilerplate), is_content, np.nan)


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block across all pages.

    Each row encodes the block's tag path, its own tag and nearest hints, a hashed bag of words, and
    layout features describing its size and position in the tree.
    """
    blocks = [block for page in pages for block in page]
    packed_bits = b"".join(
        ((box.hint | _BIT_BY_NAME[box.tag]) << _PATH_BITS | box.path).to_bytes(
            _PATH_BITS // 4, "little"
        )
        for _, box, _, _ in blocks
    )
    path_features = np.unpackbits(np.frombuffer(packed_bits, np.uint8)).reshape(
        -1, 2 * _PATH_BITS
    )
    words = Words.of(pa.array([block.text.lower() for block in blocks], pa.string()))
    buckets = (words.owners << _WORD_HASH_BITS) + top_bits(
        words.hashes(), _WORD_HASH_BITS
    )
    counts = np.bincount(buckets, minlength=len(blocks) << _WORD_HASH_BITS).reshape(
        -1, 1 << _WORD_HASH_BITS
    )
    word_features = np.sqrt(counts / np.maximum(words.counts, 1)[:, None])
    layout_features = [
        row for page in filter(None, pages) for row in _iter_layout_features(page)
    ]
    return np.hstack(
        [
            path_features,
            word_features,
            np.reshape(layout_features, (-1, _NUM_LAYOUT_FEATURES)),
        ],
        dtype=np.float32,
    )


def _iter_layout_features(page: Sequence[Block]) -> Iterator[tuple]:
    main_container, main_indices = _find_main_container(page)
    prev_depth = 0
    for block_idx, (text, box, link_density, ancestor_depth) in enumerate(page):
        levels_up = prev_depth - ancestor_depth
        levels_down = box.depth - ancestor_depth
        prev_depth = box.depth
        yield (
            len(text).bit_length() / 4 - 1.5,
            link_density,
            text[-1] in ".!?。",
            "©" in text or text.startswith("Copyright"),
            bool(box.hint & _CONTENT_MASK),
            bool(box.hint & _BOILERPLATE_MASK),
            bool(box.path & _BOILERPLATE_MASK & ~main_container.path),
            block_idx in main_indices,
            box.outer.chars / (main_container.chars + 1),
            min(box.outer.outer.chars / (main_container.chars + 1), 1),
            min(levels_up, 6) / 3,
            min(levels_down, 6) / 3,
            levels_up > 1,
            levels_down > 1,
        )


def _find_main_container(page: Sequence[Block]) -> tuple[Box, range]:
    """Return the box with the most text and the index range of its blocks. The page must be non-empty."""
    first = last = max(range(len(page)), key=lambda i: page[i].box.outer.chars)
    box = page[first].box.outer
    while first > 0 and page[first].fork >= box.depth:
        first -= 1
    while last + 1 < len(page) and page[last + 1].fork >= box.depth:
        last += 1
    return box, range(first, last + 1)


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the bitmask of the words in class, id and role, and whether the element is hidden."""
    name_bits, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in map(str.lower, _NAME_WORD_PATTERN.findall(value)):
                hashed_bit = len(_TAG_AND_HINT_NAMES) + zlib.crc32(word.encode()) % (
                    _PATH_BITS - len(_TAG_AND_HINT_NAMES)
                )
                name_bits |= (
                    _BIT_BY_NAME.get(word)
                    or _BIT_BY_NAME.get(word.removesuffix("s"))
                    or 1 << hashed_bit
                )
        elif name == "hidden" or (
            name == "style" and _DISPLAY_NONE_PATTERN.search(value)
        ):
            is_hidden = True
    return name_bits, is_hidden
