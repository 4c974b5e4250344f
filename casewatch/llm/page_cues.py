"""Binary DOM node features for main-content extraction. The content model learns their weights.

Positional features are relative to two landmarks: the core, which is the element that directly
contains the most body text, and the headline, which is the heading that introduces it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

from casewatch.llm.dom import HEADING_TAGS, TEXT_TAG, Node

N_FEATURES = 38
(
    # Features inherited by all descendants of an element.
    IN_FURNITURE,
    IN_BANNER,
    IN_ARTICLE,
    IN_CORE,
    IN_STORY,
    IN_TWIN_OF_CORE,
    IN_RECORD,
    IN_LINK_BOX,
    # Boilerplate signals are weaker inside an article, so each type gets its own feature there.
    IN_NAMED_BOX,
    IN_BOX_WITH_PREFIX,
    IN_BOX_WITH_SUFFIX,
    IN_BLOCK_WITH_SUFFIX,
    IN_NAMED_CHAPTER,
    IN_RECORD_OF_STORY,
    IN_LINK_LIST_OF_STORY,
    # Per-node features, which are not inherited.
    ALWAYS,
    HOLDS_LANDMARK,
    BEFORE_LANDMARKS,
    AFTER_CORE,
    FLOWS_IN_CORE,
    FLOWS_IN_STORY,
    STORY_IS_MARKED,
    STRAY,
    STRAY_FROM_MARKED_STORY,
    SOME_LINKS,
    MOSTLY_LINKS,
    ROW_OF_LINKS,
    OVER_25_CHARS,
    OVER_80_CHARS,
    OVER_250_CHARS,
    ENDS_SENTENCE,
    STOCK_PHRASE,
    STOCK_PHRASE_IN_BOX,
    STOCK_PHRASE_IN_STORY,
    PARAGRAPH,
    HEADING,
    ITEM,
    LOOSE,
) = (1 << bit for bit in range(N_FEATURES))
_INHERITED_MASK = ALWAYS - 1

_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
_CONTAINER_AND_LIST_TAGS = _CONTAINER_TAGS | {"ol", "ul"}
_TAG_FEATURES = {
    **dict.fromkeys(("aside", "dialog", "footer", "form", "menu", "nav"), IN_FURNITURE),
    **dict.fromkeys(("article", "main"), IN_ARTICLE),
    "header": IN_BANNER,
}
_STRUCTURE_FEATURES = {
    **dict.fromkeys(("p", "pre", "blockquote"), PARAGRAPH),
    **dict.fromkeys(("li", "dt", "dd", "td", "th", "caption", "figcaption"), ITEM),
    **dict.fromkeys(HEADING_TAGS, HEADING),
}
# Keywords commonly found in class names, ids and roles.
_NAME_FEATURES = {
    **dict.fromkeys(
        "ad ads adsense advert adverts advertisement advertising alert aside banner bottom"
        " breadcrumb breadcrumbs byline colophon comment commentlist comments complementary consent"
        " contentinfo cookie cookies copyright crumbs cta dialog disclaimer discussion disqus"
        " feedback foot footer form gdpr legal login masthead menu menubar meta modal nav navbar"
        " navigation newsletter notice overlay pager pagination paywall popular popup promo"
        " promotion rail recommended related replies reply respond responses search share sharing"
        " side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar"
        " topnav trending widget widgets".split(),
        IN_FURNITURE,
    ),
    **dict.fromkeys("head header hdr top".split(), IN_BANNER),
    **dict.fromkeys(
        "article content entry main post prose story text".split(), IN_ARTICLE
    ),
}
# Skip modifiers such as "has-sidebar" or "tag-ads", which don't describe the element's own role.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)"
)
# When selecting the core, text is weighted by one of these factors per ancestor, based on its role.
_CONTEXT_WEIGHTS = {0: 1, IN_FURNITURE: 0.02, IN_BANNER: 0.2, IN_ARTICLE: 3}
_MAX_CONTEXT_WEIGHT = 9
# Phrases typical of notices, ads and comment threads.
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|rights reserved|privacy|subscribe|newsletter|sign (?:up|in)|log ?in|advertisement"
    r"|sponsored|read more|share (?:this|on)|comments?\b|reply|related"
)
_BOILERPLATE_MAX_CHARS = 250
_SHORT_TEXT_CHARS = 60


def extract_node_features(nodes: list[Node], title: str) -> list[int]:
    """Return a feature bitmask for each node."""
    outline = _PageOutline(nodes, title)
    features = []
    for index, node in enumerate(nodes):
        inherited = features[node.parent] & _INHERITED_MASK if index else 0
        node_features = (
            outline.text_cues(index)
            if node.tag == TEXT_TAG
            else outline.element_cues(index)
        )
        features.append(outline.placed(index, ALWAYS | inherited | node_features))
    return features


class _PageOutline:
    """Subtree statistics, element roles and landmark nodes for one page."""

    def __init__(self, nodes: list[Node], title: str):
        self.nodes = nodes
        self._measure()
        self._read_layout_cells_as_boxes()
        heading_scores = self._rank_headings(title)
        self._mark_elements(heading_scores)
        self._find_landmarks(heading_scores)
        self.entries = Counter(
            self._signature(i) for i in range(len(nodes)) if self._is_entry(i)
        )

    def element_cues(self, index: int) -> int:
        node = self.nodes[index]
        features = self.marks[index] | _STRUCTURE_FEATURES.get(node.tag, 0)
        if index in self.landmark_holders:
            ignored_mask = IN_BANNER | IN_FURNITURE * (index < self.innermost_article)
            features = features & ~ignored_mask | HOLDS_LANDMARK
        elif self._is_link_box(index):
            is_plain_list = (
                node.tag not in _CONTAINER_TAGS
                and not node.names
                and self._is_told(index)
            )
            features |= IN_LINK_LIST_OF_STORY if is_plain_list else IN_LINK_BOX
        elif self.entries[self._signature(index)] > 1 and self._is_entry(index):
            is_body_record = node.tag != "article" and self._is_told(index)
            features |= IN_RECORD_OF_STORY if is_body_record else IN_RECORD
        elif self._signature(index) in self.core_signatures:
            features |= IN_TWIN_OF_CORE | IN_STORY
        if index in self.hints:
            features = features & ~IN_FURNITURE | self.hints[index] * (
                index not in self.landmark_holders
            )
        return (
            features | IN_CORE * (index == self.core) | IN_STORY * (index == self.story)
        )

    def text_cues(self, index: int) -> int:
        node = self.nodes[index]
        text, parent = node.text, self.nodes[node.parent]
        is_boilerplate = len(
            text
        ) < _BOILERPLATE_MAX_CHARS and _BOILERPLATE_PATTERN.search(text.lower())
        is_body_match = (
            bool(is_boilerplate) and not parent.names and self._is_told(node.parent)
        )
        is_boilerplate = is_boilerplate and not is_body_match
        return (
            _STRUCTURE_FEATURES.get(parent.tag, LOOSE)
            | STOCK_PHRASE_IN_STORY * is_body_match
            | HOLDS_LANDMARK * (index == self.headline)
            | ROW_OF_LINKS * (node.n_links > 1 and node.linked_chars > 0.8 * len(text))
            | ENDS_SENTENCE * (text[-1] in '.!?"”。')
            | STOCK_PHRASE * bool(is_boilerplate and self.boxes[index] != self.core)
            | STOCK_PHRASE_IN_BOX
            * bool(is_boilerplate and parent.tag in _CONTAINER_TAGS)
        )

    def placed(self, index: int, features: int) -> int:
        """Add features for text length, link density and position relative to the landmarks."""
        n_chars = self.chars[index]
        n_link_chars = self.linked[index]
        container = self.boxes[index]
        is_outside = not features & (HOLDS_LANDMARK | IN_STORY)
        return (
            features
            | BEFORE_LANDMARKS
            * (index < self.first_landmark and not features & HOLDS_LANDMARK)
            | AFTER_CORE * (index > self.core and not features & IN_CORE)
            | FLOWS_IN_CORE * (container == self.core)
            | FLOWS_IN_STORY * (container == self.story)
            | STORY_IS_MARKED * (self.story_is_marked and not is_outside)
            | STRAY * is_outside
            | STRAY_FROM_MARKED_STORY * (self.story_is_marked and is_outside)
            | SOME_LINKS * (3 * n_link_chars > n_chars)
            | MOSTLY_LINKS * (3 * n_link_chars > 2 * n_chars)
            | OVER_25_CHARS * (n_chars > 25)
            | OVER_80_CHARS * (n_chars > 80)
            | OVER_250_CHARS * (n_chars > 250)
        )

    def _measure(self) -> None:
        nodes = self.nodes
        self.chars = [len(node.text) for node in nodes]
        self.linked = [node.linked_chars for node in nodes]
        self.blocks = [int(node.tag == TEXT_TAG) for node in nodes]
        self.first_block = list(range(len(nodes)))
        for index in range(len(nodes) - 1, 0, -1):
            if self.blocks[index]:
                parent = nodes[index].parent
                self.chars[parent] += self.chars[index]
                self.linked[parent] += self.linked[index]
                self.blocks[parent] += self.blocks[index]
                self.first_block[parent] = self.first_block[index]

    def _read_layout_cells_as_boxes(self) -> None:
        """Convert cells to divs in layout tables, i.e. those with several text blocks in a cell."""
        nodes = self.nodes = list(self.nodes)
        table_by_cell = {
            i: nodes[node.parent].parent
            for i, node in enumerate(nodes)
            if node.tag == "td"
        }
        layout_tables = {
            table for cell, table in table_by_cell.items() if self.blocks[cell] > 1
        }
        for cell, table in table_by_cell.items():
            if table in layout_tables:
                # A unique class prevents sibling cells from being treated as paragraphs.
                nodes[cell] = replace(nodes[cell], tag="div", classes=f"cell-{cell}")

    def _rank_headings(self, title: str) -> dict[int, float]:
        """Return a score for each headline candidate, keyed by node index."""
        scores = {}
        for index, node in enumerate(self.nodes):
            if node.tag == TEXT_TAG:
                tag = self.nodes[node.parent].tag
                matches_title = len(node.text) * 3 > len(title) and node.text in title
                if score := (tag == "h1") + matches_title * (1 + (tag in HEADING_TAGS)):
                    scores[index] = score / (1 + (node.linked_chars == len(node.text)))
        return scores

    def _mark_elements(self, heading_scores: dict[int, float]) -> None:
        nodes = self.nodes
        self.marks = [_mark(node) for node in nodes]
        # An element with the headline and most of the text is a page wrapper, even if it is a form.
        for index in self._path(max(heading_scores, key=heading_scores.get, default=0)):
            if (
                self.marks[index] == IN_FURNITURE
                and 2 * self.chars[index] > self.chars[0]
            ):
                self.marks[index] = 0
        self._weigh_names_in_articles()
        # Map each node to its nearest container, skipping those that only act as paragraphs.
        signature_counts = Counter(
            self._signature(i) for i, node in enumerate(nodes) if node.classes
        )
        self.boxes = [0]
        for index, node in enumerate(nodes[1:], start=1):
            is_container = node.tag in _CONTAINER_TAGS and (
                self.blocks[index] > 1 or signature_counts[self._signature(index)] == 1
            )
            is_container = is_container or self.marks[index] or self._is_link_box(index)
            self.boxes.append(index if is_container else self.boxes[node.parent])

    def _weigh_names_in_articles(self) -> None:
        """Record in ``hints`` how each element inside an article matched a boilerplate keyword."""
        nodes, self.hints = self.nodes, {}
        flagged_ancestors = set()
        for index in range(len(nodes) - 1, 0, -1):
            if index in flagged_ancestors or self.marks[index] or self._is_entry(index):
                flagged_ancestors.add(nodes[index].parent)
        nearest_roles = [0]
        for index, node in enumerate(nodes[1:], start=1):
            has_boilerplate_name = (
                self.marks[index] == IN_FURNITURE and node.tag not in _TAG_FEATURES
            )
            if has_boilerplate_name and nearest_roles[node.parent] == IN_ARTICLE:
                is_section = index not in flagged_ancestors and self._is_chapter(index)
                self.hints[index] = (
                    IN_NAMED_CHAPTER if is_section else _name_feature(node)
                )
                if self.hints[index] in (IN_NAMED_CHAPTER, IN_BLOCK_WITH_SUFFIX):
                    self.marks[index] = 0
            nearest_roles.append(self.marks[index] or nearest_roles[node.parent])

    def _find_landmarks(self, heading_scores: dict[int, float]) -> None:
        nodes = self.nodes
        weights, text_scores = [1.0], Counter({0: 0.0})
        for index, node in enumerate(nodes[1:], start=1):
            weights.append(
                min(
                    weights[node.parent] * _CONTEXT_WEIGHTS[self.marks[index]],
                    _MAX_CONTEXT_WEIGHT,
                )
            )
            if unlinked_chars := len(node.text) - node.linked_chars:
                # Discount long blocks so that several paragraphs outscore a single very long one.
                text_scores[self.boxes[index]] += weights[index] * min(
                    unlinked_chars, 400 + unlinked_chars / 4
                )
        self.headline = max(
            heading_scores, key=lambda i: heading_scores[i] * weights[i], default=0
        )
        text_scores[self.boxes[self.headline]] *= 3 if self.headline else 1
        self.core = max(text_scores, key=text_scores.get)
        # Treat a heading in a banner as the site name, unless the body text directly follows it.
        between = range(self.headline, self.core)
        if weights[self.headline] < 0.1 or (
            weights[self.headline] < 0.4
            and any(self.linked[i] or self.marks[i] for i in between)
        ):
            self.headline = 0
        self.first_landmark = min(self.core, self.headline or self.core)

        core_path = self._path(self.core)
        headline_path = set(self._path(self.headline))
        self.landmark_holders = headline_path.union(core_path)
        common_ancestors = [index for index in core_path if index in headline_path]
        articles = [index for index in core_path if nodes[index].tag == "article"]
        self.story = min(
            filter(None, [common_ancestors[0], *articles[:1]]), default=self.core
        )
        self.story_is_marked = self.marks[self.story] == IN_ARTICLE
        self.innermost_article = next(
            (i for i in core_path if self.marks[i] == IN_ARTICLE), 0
        )
        self.core_signatures = {
            self._signature(index)
            for index in core_path[:2]
            if nodes[index].classes or nodes[index].tag == "section"
        }

    def _path(self, index: int) -> list[int]:
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _signature(self, index: int) -> tuple[int, str, str]:
        node = self.nodes[index]
        return node.parent, node.tag, node.classes

    def _is_link_box(self, index: int) -> bool:
        is_mostly_links = 2 * self.linked[index] > self.chars[index]
        return is_mostly_links and self.nodes[index].tag in _CONTAINER_AND_LIST_TAGS

    def _is_told(self, index: int) -> bool:
        """Return whether an element sits directly in the body of an explicitly marked article."""
        is_in_body = self.boxes[self.nodes[index].parent] in (self.story, self.core)
        return self.story_is_marked and is_in_body and self.marks[index] != IN_FURNITURE

    def _is_chapter(self, index: int) -> bool:
        """Return whether an element is a section with a heading, body text and no CSS class."""
        first_element = self.nodes[self.nodes[self.first_block[index]].parent]
        has_text = self.blocks[index] > 1 and not self._is_link_box(index)
        return (
            not self.nodes[index].classes
            and first_element.tag in HEADING_TAGS
            and has_text
        )

    def _is_entry(self, index: int) -> bool:
        """Return whether an element starts with a name or a link, like a comment or a teaser."""
        if self.blocks[index] < 2 or self.nodes[index].tag not in (
            "div",
            "li",
            "article",
        ):
            return False
        first_block = self.nodes[self.first_block[index]]
        is_heading = self.nodes[first_block.parent].tag in HEADING_TAGS
        is_name = len(first_block.text) < _SHORT_TEXT_CHARS and not is_heading
        return is_name or first_block.linked_chars == len(first_block.text)


def _name_feature(node: Node) -> int:
    """Classify a boilerplate keyword match as a full name, a prefix ("ad-slot") or a suffix."""
    roles_by_name = [
        [_NAME_FEATURES.get(word.lower()) for word in _NAME_TOKEN_PATTERN.findall(name)]
        for name in node.names.split()
    ]
    if any(IN_FURNITURE in roles and all(roles) for roles in roles_by_name):
        return IN_NAMED_BOX
    if any(roles[:1] == [IN_FURNITURE] for roles in roles_by_name):
        return IN_BOX_WITH_PREFIX
    return IN_BOX_WITH_SUFFIX if node.tag in _CONTAINER_TAGS else IN_BLOCK_WITH_SUFFIX


def _mark(node: Node) -> int:
    """Infer an element's role (boilerplate, banner, article or none) from its tag and names."""
    roles = _TAG_FEATURES.get(node.tag, 0)
    for word in _NAME_TOKEN_PATTERN.findall(node.names) if node.names else ():
        roles |= _NAME_FEATURES.get(word.lower(), 0)
    if roles & IN_FURNITURE:
        return IN_FURNITURE
    # An article header is neither the site banner nor the article itself.
    return 0 if roles == IN_BANNER | IN_ARTICLE else roles
