"""Data augmentation for the block labeller: embeds corpus text in random page layouts.

Crawled markup provides labels only for pages that are already easy to classify. Synthetic pages are
assembled from common site components, with or without semantic tags and class names, so the label
of every block is known.
"""

import random
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from bounceback.llm.html_blocks import CONTENT_HINTS, Block, read_blocks

# Private-use character that prefixes every article block while a page is being generated.
_MARKER_CHAR = ""

# Typical boilerplate phrases for each site component.
_PHRASES = {
    "menu": [
        "Home",
        "About",
        "Contact",
        "News",
        "Blog",
        "Search",
        "Log in",
        "Privacy",
        "Terms",
    ],
    "notice": [
        "We use cookies to improve your experience on this site.",
        "By continuing you accept our privacy policy and terms of use.",
        "Please enable JavaScript to view this page.",
    ],
    "advert": [
        "Advertisement",
        "Sponsored",
        "Buy now and save!",
        "Special offer, today only",
    ],
    "form": [
        "Subscribe to our newsletter",
        "Sign up",
        "Your email",
        "Name",
        "Send",
        "Accept",
    ],
    "links": [
        "Related articles",
        "Popular",
        "Share this",
        "Read more",
        "Categories",
        "Follow us",
    ],
    "comments": [
        "Comments",
        "3 comments",
        "Reader comments",
        "Leave a reply",
        "Discussion",
    ],
    "author": ["says:", "wrote:", "2 days ago", "on 12 May 2021", ""],
    "footer": ["© 2024", "All rights reserved.", "Copyright 2020", "Powered by"],
}

# Non-semantic class names, and page-level class names that could mislead the labeller.
_NEUTRAL_NAMES = "block box col container inner item left row text wrap".split()
_PAGE_NAMES = [
    "page",
    "content",
    "main",
    "site has-sidebar",
    "layout with-menu",
    "wrapper",
]

_CELL_START_PATTERN = re.compile(r"<td>(<div[^>]*>)+")


class _SiteStyle(NamedTuple):
    """A site's rates of semantic tags and class names, its fallback tag and its sparseness."""

    tag_rate: float = 0.0
    name_rate: float = 0.0
    plain_tag: str = "div"
    sparseness: int = 1


class LayoutGenerator:
    """Generates synthetic pages from paragraphs. Output is deterministic for a given seed."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        cleaned = (
            text.translate(dict.fromkeys(map(ord, "<>&" + _MARKER_CHAR)))
            for text in paragraphs
        )
        self._paragraphs = [words for text in cleaned if (words := text.split())] or [
            ["text"]
        ]
        self._random = random.Random(seed)
        self._style = _SiteStyle()

    def page(self) -> tuple[list[Block], np.ndarray]:
        """Generate a page and return its blocks and labels (1 for article, 0 for boilerplate)."""
        self._style = _SiteStyle(
            *self._random.choices([0, 0, 0.6, 1], k=2),
            *self._random.choices(["div", "section", "td"], [6, 1, 1]),
            self._random.choice([1, 1, 2, 4]),
        )
        header = self._some(
            (self._notice, 0.3), (self._masthead, 0.7), (self._menu, 0.7)
        )
        main_content = (
            self._some((self._advert, 0.3), (self._menu, 0.2)) + self._article()
        )
        main_content += self._some(
            (self._links, 0.4),
            (self._advert, 0.3),
            (self._comments, 0.5),
            (self._form, 0.3),
        )
        columns = [
            (
                self._part("main", "main content", main_content)
                if self._chance(0.5)
                else main_content
            )
        ]
        columns += [self._sidebar() for _ in range(self._random.choice([0, 1, 1, 2]))]
        self._random.shuffle(columns)
        footer = self._some((self._footer, 0.9), (self._notice, 0.2))
        html = self._arranged(header, columns, footer)
        if self._chance(0.3):
            tag = self._random.choice(["div", "div", "div", "form"])
            html = f'<{tag} class="{self._random.choice(_PAGE_NAMES)}">{html}</{tag}>'
        blocks = read_blocks(html)
        labels = np.array([_MARKER_CHAR in block.text for block in blocks], float)
        return [
            block._replace(text=block.text.replace(_MARKER_CHAR, ""))
            for block in blocks
        ], labels

    def _arranged(self, header: str, columns: Sequence[str], footer: str) -> str:
        cells = "<tr><td>" + "<td>".join(columns)
        layout_weights = {
            header + "".join(columns) + footer: 20,
            f"{header}<table>{cells}</table>{footer}": 2,
            f"<table><tr><td>{header}{cells}<tr><td>{footer}</table>": 3,
            self._article(): 1,
        }
        (html,) = self._random.choices(
            list(layout_weights), list(layout_weights.values())
        )
        # Legacy table layouts put content directly in the cell, with no wrapper div.
        return _CELL_START_PATTERN.sub("<td>", html) if self._chance(0.7) else html

    def _article(self) -> str:
        paragraph_template = self._random.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [8, 1, 1]
        )[0]

        def make_text(min_words: int, max_words: int) -> str:
            return _MARKER_CHAR + self._prose(min_words, max_words)

        def make_item() -> str:
            return "<li>" + make_text(2, 25)

        def make_row() -> str:
            return "<tr>" + self._repeat(2, 3, lambda: f"<td>{make_text(1, 4)}")

        factory_weights = {
            lambda: paragraph_template.format(make_text(15, 200)): 24,
            lambda: paragraph_template.format(make_text(1, 15)): 5,
            lambda: self._element(
                ["h2", "h3", "h4"], _MARKER_CHAR + self._words(1, 8)
            ): 3,
            lambda: self._element(["ul", "ol"], self._repeat(2, 5, make_item)): 2,
            lambda: self._element(
                ["blockquote", "section", "div"], f"<p>{make_text(8, 80)}</p>"
            ): 1,
            lambda: self._element(
                ["blockquote", "pre", "figcaption"], make_text(4, 40)
            ): 1.5,
            lambda: f"<table>{self._repeat(2, 3, make_row)}</table>": 0.5,
            self._advert: 1.5,
            self._links: 0.5,
        }
        count = self._random.choice([0, 1, 2, 3, 4, 6, 8, 12, 20])
        factories = self._random.choices(
            list(factory_weights), list(factory_weights.values()), k=count
        )
        body = paragraph_template.format(make_text(3, 150)) + "".join(
            factory() for factory in factories
        )
        if self._chance(0.25):
            body = self._part("section", "content entry", body)
        title = (
            self._element(["h1", "h1", "h1", "h2"], make_text(2, 12))
            if self._chance(0.85)
            else ""
        )
        if self._chance(0.15):
            title = self._part("header", "entry-header", title)
        footer = self._some(
            (self._links, 0.2), (self._comments, 0.15), (self._form, 0.1)
        )
        return self._part("article", " ".join(CONTENT_HINTS), title + body + footer)

    def _masthead(self) -> str:
        site_name = self._link(1, 3) if self._chance(0.6) else self._words(1, 3)
        tagline = (
            self._element(["p", "div"], self._prose(3, 14)) if self._chance(0.5) else ""
        )
        inner_html = (
            self._element(["h1", "div"], site_name)
            + tagline
            + self._some((self._menu, 0.6))
        )
        return self._part("header", "header masthead banner", inner_html)

    def _menu(self) -> str:
        def make_link() -> str:
            return f"<a>{self._wording('menu', 1, 2)}</a>"

        separator = self._random.choice([" ", " | ", " › "])
        inline_menu = separator.join(
            make_link() for _ in range(self._random.randint(2, 7))
        )
        list_menu = f"<ul>{self._repeat(2, 7, lambda: '<li>' + make_link())}</ul>"
        class_names = "nav navbar navigation menu breadcrumb toolbar pagination"
        return self._part(
            "nav", class_names, self._random.choice([inline_menu, list_menu])
        )

    def _notice(self) -> str:
        inner_html = self._maybe_paragraph(self._wording("notice", 8, 40))
        inner_html += (
            self._element(["button", "a"], "Accept") if self._chance(0.6) else ""
        )
        return self._part(
            "div", "cookie consent notice alert popup modal banner dialog", inner_html
        )

    def _advert(self) -> str:
        text = self._wording("advert", 3, 25)
        text = self._random.choice(
            [text, text, f"<a>{text}</a>", f"{text} {self._link(1, 3)}"]
        )
        class_names = "ad ads advert advertisement sponsor sponsored promo banner"
        return self._part(
            self._random.choice(["aside", "div"]),
            class_names,
            self._maybe_paragraph(text),
        )

    def _form(self) -> str:
        def make_field() -> str:
            return self._element(
                ["label", "button", "p", "h3"], self._wording("form", 1, 14)
            )

        form_html = f"<form>{self._repeat(1, 4, make_field)}</form>"
        if self._chance(0.5):
            return form_html
        return self._part("div", "newsletter subscribe search login", form_html)

    def _links(self) -> str:
        has_teasers = self._chance(0.3)

        def make_item() -> str:
            teaser = self._maybe_paragraph(self._prose(5, 25)) if has_teasers else ""
            return f"<li>{self._link(1, 9)} {teaser}"

        inner_html = f"{self._heading('links')}<ul>{self._repeat(2, 5, make_item)}</ul>"
        return self._part("aside", "related share social widget", inner_html)

    def _sidebar(self) -> str:
        def make_blurb() -> str:
            paragraphs = self._repeat(1, 2, lambda: f"<p>{self._prose(8, 70)}</p>")
            return self._heading("links") + paragraphs

        widgets = (
            (self._links, 0.8),
            (make_blurb, 0.6),
            (self._advert, 0.3),
            (self._form, 0.2),
        )
        return self._part(
            "aside", "sidebar complementary widget aside", self._some(*widgets)
        )

    def _comments(self) -> str:
        has_author = self._chance(0.8)
        has_reply_link = self._chance(0.4)
        has_wrapper = self._chance(0.85)
        author_tag, wrapper_tag = (
            self._random.choice(["b", "a", "div", "p", "h4"]),
            "div",
        )
        if self._chance(0.3):
            wrapper_tag = "article"

        def make_comment() -> str:
            byline = f"{self._words(1, 2)} {self._random.choice(_PHRASES['author'])}"
            inner_html = (
                self._element([author_tag], byline) * has_author
                + f"<p>{self._prose(4, 90)}</p>"
            )
            inner_html += "<a>Reply</a>" * has_reply_link
            return (
                self._part(wrapper_tag, "comment reply", inner_html)
                if has_wrapper
                else inner_html
            )

        inner_html = self._heading("comments") + self._repeat(1, 5, make_comment)
        return self._part("section", "comments discussion", inner_html)

    def _footer(self) -> str:
        text = self._repeat(
            1, 2, lambda: self._maybe_paragraph(self._wording("footer", 3, 30))
        )
        inner_html = self._some((self._menu, 0.4)) + text
        return self._part("footer", "footer copyright contentinfo", inner_html)

    def _part(self, tag: str, class_names: str, inner_html: str) -> str:
        """Wrap HTML in an element whose tag and class are randomly semantic or generic."""
        tag = tag if self._chance(self._style.tag_rate) else self._style.plain_tag
        random_class = "".join(self._random.choices("bcfgjkqvwxz", k=3))
        class_attr = self._random.choice(
            ["", random_class, self._random.choice(_NEUTRAL_NAMES)]
        )
        if self._chance(self._style.name_rate):
            class_attr += " " + self._random.choice(class_names.split())
        element = f'<{tag} class="{class_attr}">{inner_html}</{tag}>'
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def _heading(self, component: str) -> str:
        heading = self._element(["h2", "h3", "h4"], self._wording(component, 1, 3))
        return heading if self._chance(0.7) else ""

    def _wording(self, component: str, min_words: int, max_words: int) -> str:
        phrase = self._random.choice(_PHRASES[component])
        prose = self._prose(min_words, max_words)
        return self._random.choice([phrase, prose, f"{phrase} {prose}"])

    def _prose(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        if max_words > 20 and self._chance(0.2):
            text += f" {self._link(1, 4)} {self._words(1, 8)}"
        return text + "." if max_words > 3 and self._chance(0.8) else text

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        words = []
        while len(words) < count:
            words += self._random.choice(self._paragraphs)[:count]
        return " ".join(words[:count]).rstrip(".,") or "text"

    def _maybe_paragraph(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.5) else text + " "

    def _element(self, tags: Sequence[str], inner_html: str) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{inner_html}</{tag}>"

    def _repeat(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, *components: tuple[Callable[[], str], float]) -> str:
        fragments = [
            factory()
            for factory, probability in components
            if self._chance(probability**self._style.sparseness)
        ]
        self._random.shuffle(fragments)
        return "".join(fragments)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
