"""Synthetic labelled pages for bootstrapping a content model when a crawl has no labels.

Each page is an article of random words in a randomly chosen layout, surrounded by typical
boilerplate. Real sites identify page sections by semantic tags, by class names or not at all. The
layouts cover all three cases so that the model also learns to rely on structure alone.
"""

from __future__ import annotations

import random
import string
from html import escape

from pyspark.sql import DataFrame, SparkSession

from casewatch.llm.html_extraction import BLOCK_SEPARATOR
from casewatch.sources.tables import create_local_table

# Maps each page section to its typical HTML tag and class names.
_PAGE_SECTIONS = {
    "banner": ("header", ("site-header", "masthead", "top")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs")),
    "notice": ("div", ("cookie-notice", "consent", "alert")),
    "advert": ("div", ("ad", "ad-slot", "inline-ad", "sponsored", "promo")),
    "sidebar": ("aside", ("sidebar", "rail", "widget")),
    "links": ("aside", ("related-posts", "share", "tags")),
    "form": ("form", ("newsletter", "search", "signup")),
    "comments": ("section", ("comments", "discussion", "responses")),
    "comment": ("article", ("comment", "reply")),
    "footer": ("footer", ("footer", "colophon", "legal")),
    "page": ("div", ("page", "container", "has-sidebar")),
    "main": ("main", ("main", "content", "column")),
    "story": ("article", ("post", "story", "entry")),
    "heading": ("header", ("entry-header", "title")),
    "body": ("div", ("entry-content", "article-body", "text")),
    "section": ("section", ("block", "chapter")),
}
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter!",
    "Sponsored",
    "Advertisement",
    "",
)
# Class names, ids and words that appear in both article content and boilerplate.
_STYLE_CLASSES = ("pad-bottom", "pull-side", "small-meta")
_SECTION_NAMES = (
    "discussion",
    "responses",
    "related-studies",
    "tree-search",
    "side-effects",
)
_TOPICS = ("cookies", "privacy", "related", "comments", "reply")


def generate_seed_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages, each with its ``html`` and main content ``text``."""
    pages = [
        _RandomPageBuilder(random.Random(f"{seed}/{page_index}")).page()
        for page_index in range(n_pages)
    ]
    return create_local_table(spark, pages, "html string, text string")


class _RandomPageBuilder:
    def __init__(self, rng: random.Random):
        self._draws, self._content = rng, []
        self._by_tag, self._by_name = rng.choice(
            [(1, 1), (1, 0.4), (0, 1), (0.3, 0.6), (0, 0)]
        )
        self._in_cells = not self._by_tag and self._chance(0.25)
        self._marks = {
            section: self._mark(*markup) for section, markup in _PAGE_SECTIONS.items()
        }
        self._is_tagged = self._marks["story"][0] == "article"
        self._paragraph = rng.choices(
            ["p", "div", 'div class="par"', "br"], [8, 1, 1, 1]
        )[0]

    def page(self) -> tuple[str, str]:
        headline = self._words(2, 10)
        site_name = self._words(1, 3)
        logo_template = self._draws.choice(
            ["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"]
        )
        banner = self._box(
            "banner",
            logo_template.format(site_name),
            self._some(0.4, self._prose("p", 1)),
        )
        article = self._some(0.97, self._story(headline))
        if not article:
            self._content.clear()
        main = self._some(0.2, self._advert()) + article + self._after_story(0.5)
        columns = [self._maybe_box(0.6, "main", main), self._some(0.6, self._sidebar())]
        self._draws.shuffle(columns)
        body_parts = [
            self._some(0.3, self._notice("notice")),
            self._some(0.7, banner),
            self._some(0.9, self._maybe_box(0.8, "menu", self._links(1, 2))),
            self._some(0.4, self._advert()),
            self._maybe_box(0.4, "page", "".join(columns)),
            self._some(0.2, self._notice("notice")),
            self._some(0.9, self._footer(site_name)),
        ]
        title = self._draws.choice(
            [headline, headline, f"{headline} | {site_name}", site_name]
        )
        body_html = self._maybe_box(0.3, "page", "".join(body_parts))
        html = (
            f"<html><head><title>{title}</title></head><body>{body_html}</body></html>"
        )
        return html, BLOCK_SEPARATOR.join(self._content)

    def _story(self, headline: str) -> str:
        heading = ""
        if self._chance(0.8):
            tag = self._draws.choice(["h1", "h1", "h1", "h2"])
            heading = self._maybe_box(0.25, "heading", self._kept(tag, headline))
        if self._marks["body"][1] and self._chance(0.1):
            parts = heading + self._flow(3), self._flow(self._draws.randint(1, 4))
            return self._advert().join(self._box("body", part) for part in parts)
        if self._chance(0.3):
            body = "".join(self._section() for _ in range(self._draws.randint(2, 4)))
        else:
            body = self._flow(self._draws.choice([1, 2, 4, 8, 14]))
        article = heading + self._maybe_box(0.4, "body", body) + self._after_story(0.1)
        return self._maybe_box(1 if self._is_tagged else 0.8, "story", article)

    def _section(self) -> str:
        heading = self._kept("h2", self._words(1, 6)) if self._chance(0.7) else ""
        text = self._flow(self._draws.randint(1, 4))
        if heading and self._is_tagged and self._chance(0.4):
            return f'<section id="{self._draws.choice(_SECTION_NAMES)}">{heading}{text}</section>'
        return self._box("section", heading, text)

    def _lookalike(self) -> str:
        """Generate article content that resembles boilerplate in class name, structure or wording."""

        def build_labelled_item() -> str:
            label = self._kept("div", self._words(1, 3))
            text = self._kept("p", self._sentences(3))
            return f'<div class="item">{label}{text}</div>'

        def build_link_item() -> str:
            self._content.append(self._words(1, 4))
            return f'<li><a href="#">{self._content[-1]}</a></li>'

        item_range = range(self._draws.randint(2, 4))
        topic = self._draws.choice(_TOPICS)
        builders = [
            lambda: self._kept(
                f'p class="{self._draws.choice(_STYLE_CLASSES)}"', self._sentences(3)
            ),
            lambda: self._kept(
                "div", f"{self._words(1, 4)} {topic} {self._words(1, 9).lower()}."
            ),
            lambda: "".join(build_labelled_item() for _ in item_range),
            lambda: f"<ul>{''.join(build_link_item() for _ in item_range)}</ul>",
        ]
        return self._draws.choice(builders)()

    def _flow(self, n_blocks: int) -> str:
        return self._kept(self._paragraph, self._sentences(6)) + "".join(
            self._article_block() for _ in range(n_blocks - 1)
        )

    def _article_block(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return "".join(self._kept(tag, self._words(1, max_words)) for _ in range(3))

        builder_weights = {
            lambda: self._kept(self._paragraph, self._sentences(6)): 24,
            lambda: self._kept(
                self._paragraph, self._words(1, 5) + self._some(0.6, ".")
            ): 5,
            lambda: self._kept("p", f"© {self._words(1, 6)}. All rights reserved."): 1,
            lambda: self._kept(self._draws.choice(["h2", "h3"]), self._words(1, 7)): 3,
            lambda: f"<ul>{build_items('li', 14)}</ul>": 2,
            lambda: f"<table><tr>{build_items('th', 2)}</tr><tr>{build_items('td', 4)}</tr></table>": 1,
            lambda: f"<blockquote>{self._kept('p', self._sentences(2))}</blockquote>": 1,
            lambda: f"<figure>{self._kept('figcaption', self._words(3, 9))}</figure>": 1,
            lambda: self._kept("pre", self._words(3, 20)): 1,
            self._lookalike: 6 * self._is_tagged,
            self._advert: 2 * self._by_name,
            lambda: self._box("links", self._links(1, 6)): 1,
            lambda: f"<p>{' | '.join(self._anchors(1, 2))}</p>": 0.5,
        }
        return self._draws.choices(
            list(builder_weights), list(builder_weights.values())
        )[0]()

    def _after_story(self, probability: float) -> str:
        comments = (self._comment() for _ in range(self._draws.randint(1, 5)))
        form = f"<label>{self._words(1, 3)}</label><input>{self._some(0.5, self._prose('p', 1))}"
        heading = self._some(
            0.5, f"<h3>{self._some(0.5, 'Comments') or self._words(1, 3)}</h3>"
        )
        return (
            self._some(
                probability, self._box("links", self._subheading(), self._links(2, 8))
            )
            + self._some(probability, self._box("comments", heading, *comments))
            + self._some(probability / 2, self._box("form", form))
        )

    def _comment(self) -> str:
        reply_link = self._some(0.4, '<a href="#">Reply</a>')
        return self._box(
            "comment",
            f"<div>{self._words(1, 4)}</div>",
            self._prose("p", 4),
            reply_link,
        )

    def _sidebar(self) -> str:
        about = self._some(0.6, self._prose("p", 3))
        return self._box(
            "sidebar", self._subheading(), about, self._some(0.8, self._links(1, 7))
        )

    def _footer(self, site_name: str) -> str:
        text = self._some(0.7, f"&copy; {site_name} ") + self._sentences(1)
        links = self._some(0.5, self._links(1, 2))
        return self._box(
            "footer", links, text if self._chance(0.5) else f"<p>{text}</p>"
        )

    def _advert(self) -> str:
        return self._notice("advert")

    def _notice(self, section: str) -> str:
        text = f"{self._draws.choice(_NOTICES)} {self._sentences(2)}"
        link = self._some(0.4, f'<a href="#">{self._words(1, 3)}</a>')
        return self._box(section, text if self._chance(0.5) else f"<p>{text}</p>", link)

    def _links(self, min_words: int, max_words: int) -> str:
        links = self._anchors(min_words, max_words)
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _anchors(self, min_words: int, max_words: int) -> list[str]:
        n_links = self._draws.randint(2, 5)
        return [
            f'<a href="#">{self._words(min_words, max_words)}</a>'
            for _ in range(n_links)
        ]

    def _subheading(self) -> str:
        return self._some(0.6, f"<h3>{self._words(1, 3)}</h3>")

    def _kept(self, tag: str, text: str) -> str:
        """Record ``text`` as main content and render it as a block, sometimes with a link."""
        self._content.append(text)
        words = escape(text).split()
        if self._chance(0.2):
            link_index = self._draws.randrange(len(words))
            words[link_index] = f'<a href="#">{words[link_index]}</a>'
        closing_tag = "<br><br>" if tag == "br" else f"</{tag.split()[0]}>"
        return f"<{tag}>{' '.join(words)}{closing_tag}"

    def _prose(self, tag: str, max_sentences: int) -> str:
        return f"<{tag}>{self._sentences(max_sentences)}</{tag}>"

    def _mark(self, tag: str, class_names: tuple[str, ...]) -> tuple[str, str]:
        fallback_class = self._some(0.7, f"x{self._draws.randrange(10_000)}")
        class_name = (
            self._draws.choice(class_names)
            if self._chance(self._by_name)
            else fallback_class
        )
        return (
            tag if self._chance(self._by_tag) else "div"
        ), class_name and f' class="{class_name}"'

    def _box(self, section: str, *children: str) -> str:
        tag, attributes = self._marks[section]
        if self._in_cells:
            return f"<table><tr><td{attributes}>{''.join(children)}</td></tr></table>"
        return f"<{tag}{attributes}>{''.join(children)}</{tag}>"

    def _maybe_box(self, probability: float, section: str, inner_html: str) -> str:
        return (
            self._box(section, inner_html) if self._chance(probability) else inner_html
        )

    def _sentences(self, max_sentences: int) -> str:
        return " ".join(
            f"{self._words(3, 18)}."
            for _ in range(self._draws.randint(1, max_sentences))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._draws.choices(
            range(2, 10), k=self._draws.randint(min_words, max_words)
        )
        words = (
            "".join(self._draws.choices(string.ascii_lowercase, k=n)) for n in lengths
        )
        return " ".join(words).capitalize()

    def _some(self, probability: float, html: str) -> str:
        return html if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability
