"""Extract the main article from web pages by scoring the element tree.

Boilerplate is removed first. Each remaining paragraph is scored by its length and comma count, and
the score is propagated to its ancestor containers. Each container's score is then discounted by its
link density. The top-scoring container is kept, along with any siblings that appear to continue it.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from meterspark.llm.batches import split_batches, map_arrow_batches
from meterspark.llm.expressions import coalesce_to_empty
from meterspark.llm.html_tree import HEADING_TAGS, WIDGET_TAGS, Element, Page

# Elements treated as a paragraph, or a list or table of paragraphs, rather than as a container.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
BOILERPLATE_TAGS = WIDGET_TAGS | {"aside", "dialog", "footer", "menu", "nav"}
# Words in a class, id or role that indicate boilerplate, followed by those that indicate content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertisements advertising alert banner
    banners breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog discussion disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice notices pager pagination popup promo promos related replies reply
    respond share sharing sidebar sidenav signup social sponsor sponsored submenu subscribe toolbar
    topbar""".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Boilerplate words that may also label a whole-page wrapper, as in "sidebar-right".
LAYOUT_WORDS = frozenset(
    "footer menu nav navbar navigation sidebar sidenav topbar".split()
)
# Narrower list for inline elements, where a word like "comment" may label highlighted code.
ADVERT_WORDS = frozenset("ad ads advert advertisement sponsored".split())
# Headings of sections that follow an article, in English, German, French and Spanish.
TRAILING_SECTION_PATTERN = re.compile(
    r"""(?:\d+\ |readers?['’]?\ |user\ )?
    (?: comments? | replies | responses | kommentare? | commentaires? | comentarios?
      | leave\ a\ (?:comment|reply) | (?:related|more)\ (?:articles|posts|stories) )
    (?:\ ?\(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
COPYRIGHT_MARKERS = ("©", "Copyright ©", "Copyright (c)", "All rights reserved")
LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Labels such as "has-sidebar" or "comments-open" describe an element's state or topic, not its role.
DESCRIPTIVE_LABEL_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:category|has|no|tag|with)[-_][\w-]*|comments[-_](?:closed|enabled|open))"
)
LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden=["']?true"""
)

# The fraction of a paragraph's score added to its container, that container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 25
HEADLINE_FACTOR = 1.5
SIBLING_SCORE_RATIO = 0.2
MAX_SIBLING_LINK_DENSITY = 0.25
MAX_LIST_LINK_DENSITY = 0.7


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each row; ``text`` is empty if none is found.

    Each page is processed independently and in full, without a shuffle. A null ``html`` is treated
    as empty.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "html"):
            sources = chunk["html"].to_pylist()
            texts = [
                extract_main_text(source.decode("utf-8-sig", "replace"))
                for source in sources
            ]
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    raw_pages = pages.select(
        "page_id", col("url").cast("string"), coalesce_to_empty("html").cast("binary")
    )
    schema = raw_pages.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    return map_arrow_batches(raw_pages, extract_batches, schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def extract_main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, joined by single spaces."""
    page = Page(html, _is_foreign)
    labels = _collect_labels(page)
    boilerplate = _find_boilerplate(page, labels, set())
    if page_wrappers := _find_page_wrappers(page, labels, boilerplate):
        boilerplate = _find_boilerplate(page, labels, page_wrappers)
    blocks = [block for block in page.blocks if block[0] not in boilerplate]
    if not blocks:
        return ""
    char_counts = _sum_subtrees(
        page, [(element, len(text)) for element, text, _ in blocks]
    )
    link_chars = _sum_subtrees(page, [(element, count) for element, _, count in blocks])
    link_density = {
        element: link_chars[element] / count
        for element, count in char_counts.items()
        if count
    }

    raw_scores = _score_containers(blocks)
    for container in {
        element.parent for element, _, _ in blocks if element.tag == "h1"
    }:
        raw_scores[container] *= HEADLINE_FACTOR
    scores = {
        element: (score + CONTENT_BONUS * _is_content(element, labels))
        * (1 - link_density[element])
        for element, score in raw_scores.items()
    }
    best = _expand_to_article(max(scores, key=scores.get), char_counts)
    min_sibling_score = SIBLING_SCORE_RATIO * max(scores.values())
    for element in reversed(page.elements[1:]):
        if element in scores and char_counts[element.parent] == char_counts[element]:
            scores[element.parent] = max(scores[element], scores.get(element.parent, 0))
    has_headline = (
        next(element for element, _, _ in blocks if best.holds(element)).tag == "h1"
    )
    copyright_notices = {
        element for element, text, _ in blocks if text.startswith(COPYRIGHT_MARKERS)
    }

    def is_continuation(sibling: Element) -> bool:
        if (
            link_density[sibling] > MAX_SIBLING_LINK_DENSITY
            or sibling in copyright_notices
        ):
            return False
        if has_headline and sibling.number < best.number:
            return False
        if best.tag in ("article", "main"):
            return sibling.tag == "h1"
        is_similar = labels[best] and (sibling.tag, labels[sibling]) == (
            best.tag,
            labels[best],
        )
        return (
            bool(is_similar)
            or sibling.tag in PARAGRAPH_TAGS
            or scores.get(sibling, 0) >= min_sibling_score
        )

    selected = {best}
    for element in filter(link_density.__contains__, page.elements):
        if element.parent in selected:
            is_list = element.last > element.number or element.tag == "div"
            is_minor = 2 * char_counts[element] < char_counts[best]
            if not (
                is_list and is_minor and link_density[element] > MAX_LIST_LINK_DENSITY
            ):
                selected.add(element)
        elif element.parent is best.parent and is_continuation(element):
            selected.add(element)
    return " ".join(text for element, text, _ in blocks if element in selected)


def _score_containers(blocks: list[tuple[Element, str, int]]) -> Counter:
    """Score each container by the weighted scores of its descendant paragraphs."""
    scores, container_cache = Counter(), {}
    for element, text, _ in blocks:
        comma_count = text.count(",") + text.count("，")
        score = (
            min(len(text) / FULL_PARAGRAPH_CHARS, 1)
            + comma_count
            + min(len(text) // 100, 3)
        )
        container = element
        while container.tag in PARAGRAPH_TAGS:
            container = container_cache.get(container, container.parent)
        container_cache[element] = container
        for weight in ANCESTOR_WEIGHTS:
            scores[container] += weight * score
            if not (container := container.parent):
                break
    return scores


def _expand_to_article(best: Element, char_counts: Counter) -> Element:
    """Return the article enclosing ``best``, or else its outermost wrapper that adds no text."""
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while (
        best.tag != "main"
        and best.parent
        and char_counts[best.parent] == char_counts[best]
    ):
        best = best.parent
    return best


def _find_boilerplate(
    page: Page, labels: dict[Element, set[str]], page_wrappers: set[Element]
) -> set[Element]:
    """Return boilerplate elements, such as menus, adverts and comments, and their descendants.

    A form or an element labelled as boilerplate may also wrap the whole page. It is exempt if it is
    in ``page_wrappers``, contains the main element, or contains the headline and most of the prose.
    Headings in an article's header are kept.
    """
    prose_chars = _count_prose_chars(page)
    main_counts = _sum_subtrees(
        page, [(e, 1) for e in page.elements if e.tag == "main"]
    )
    headline_counts = _sum_subtrees(
        page, [(e, 1) for e in page.elements if e.tag == "h1"]
    )
    trailing = _find_trailing_sections(page) | _find_secondary_articles(page, labels)
    boilerplate = set()
    in_article = set()
    in_header = set()
    for element in page.elements[1:]:
        tag, parent = element.tag, element.parent
        if tag == "article" or parent in in_article:
            in_article.add(element)
        is_header = tag == "header" or (tag != "body" and "header" in labels[element])
        is_likely_boilerplate = tag == "form" or (
            tag != "body" and labels[element] & BOILERPLATE_WORDS
        )
        is_major = (
            tag == "article" or 2 * prose_chars[element] > prose_chars[page.elements[0]]
        )
        wraps_content = (
            element in page_wrappers
            or main_counts[element]
            or (headline_counts[element] and is_major)
        )
        if (
            parent in boilerplate
            or tag in BOILERPLATE_TAGS
            or _is_hidden(element.attributes)
        ):
            boilerplate.add(element)
        elif not wraps_content and (is_likely_boilerplate or element in trailing):
            boilerplate.add(element)
        elif not wraps_content and is_header and element not in in_article:
            boilerplate.add(element)
        elif (is_header and not wraps_content) or parent in in_header:
            in_header.add(element)
    return boilerplate | {
        element for element in in_header if element.tag not in HEADING_TAGS
    }


def _find_page_wrappers(
    page: Page, labels: dict[Element, set[str]], boilerplate: set[Element]
) -> set[Element]:
    """Return likely whole-page wrappers if all content was classified as boilerplate.

    A wrapper contains most of the prose as well as some boilerplate, and its labels include no
    boilerplate words other than ``LAYOUT_WORDS``.
    """
    content_roots = {e for e in page.elements if e.tag in ("article", "main")}
    if (
        content_roots
        | {e for e, text, link_chars in page.blocks if link_chars < len(text)}
    ) - boilerplate:
        return set()
    layout_elements = [
        e
        for e in page.elements[1:]
        if e.tag in BOILERPLATE_TAGS or labels[e] & LAYOUT_WORDS
    ]
    layout_counts = _sum_subtrees(
        page, [(e.parent, 1) for e in layout_elements if e.tag not in WIDGET_TAGS]
    )
    prose_chars = _count_prose_chars(page)
    return {
        element
        for element in layout_counts
        if 2 * prose_chars[element] > prose_chars[page.elements[0]]
        and labels[element] & BOILERPLATE_WORDS <= LAYOUT_WORDS
    }


def _find_secondary_articles(
    page: Page, labels: dict[Element, set[str]]
) -> set[Element]:
    """Return sibling article elements, such as teasers or replies, after the main story's text."""
    articles = [element for element in page.elements if element.tag == "article"]
    if len(articles) < 2:
        return set()
    headline_parents = {
        element.parent for element, _, _ in page.blocks if element.tag == "h1"
    }
    story_containers = {
        e for e in headline_parents if e.tag != "main" and _is_content(e, labels)
    }
    paragraph_numbers = [
        e.number
        for e, _, _ in page.blocks
        if e.tag == "p" and e.parent in story_containers
    ]
    story_start = min(paragraph_numbers, default=len(page.elements))
    article_counts = Counter(a.parent for a in articles)
    return {
        a for a in articles if a.number > story_start and article_counts[a.parent] > 1
    }


def _find_trailing_sections(page: Page) -> set[Element]:
    """Return headings such as "3 comments", along with their following siblings.

    If a later sibling heading of equal or higher rank starts another topic, the section is treated
    as part of the article instead.
    """
    trailing_headings = {
        element
        for element, text, _ in page.blocks
        if element.tag in HEADING_TAGS
        and element.tag != "h1"
        and TRAILING_SECTION_PATTERN.fullmatch(text)
    }
    sections_by_parent: dict[Element, list[Element]] = {}
    for element in page.elements:
        if element in trailing_headings:
            sections_by_parent.setdefault(element.parent, []).append(element)
        elif section := sections_by_parent.get(element.parent):
            if element.tag in HEADING_TAGS and element.tag <= section[0].tag:
                section.clear()
            else:
                section.append(element)
    return set().union(*sections_by_parent.values())


def _sum_subtrees(page: Page, element_values: list[tuple[Element, int]]) -> Counter:
    """Sum the values of each element and all its descendants."""
    totals = Counter()
    for element, value in element_values:
        totals[element] += value
    for element in reversed(page.elements):
        if element.parent and element in totals:
            totals[element.parent] += totals[element]
    return totals


def _count_prose_chars(page: Page) -> Counter:
    """Count the characters in each element's subtree, excluding links and headings."""
    blocks = [block for block in page.blocks if block[0].tag not in HEADING_TAGS]
    return _sum_subtrees(
        page,
        [(element, len(text) - link_chars) for element, text, link_chars in blocks],
    )


def _collect_labels(page: Page) -> dict[Element, set[str]]:
    """Map each element to its label words, ignoring heading labels that just repeat the heading."""
    labels = {
        element: _extract_label_words(element.attributes) for element in page.elements
    }
    for element, text, _ in page.blocks:
        if element.tag in HEADING_TAGS and labels[element] == set(
            LABEL_WORD_PATTERN.findall(text.lower())
        ):
            labels[element] = set()
    return labels


def _extract_label_words(attributes: str) -> set[str]:
    values = DESCRIPTIVE_LABEL_PATTERN.sub(
        "", " ".join(LABEL_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return {word.lower() for word in LABEL_WORD_PATTERN.findall(values)}


def _is_content(element: Element, labels: dict[Element, set[str]]) -> bool:
    return element.tag in ("article", "main") or bool(labels[element] & CONTENT_WORDS)


def _is_foreign(attributes: str) -> bool:
    return _is_hidden(attributes) or bool(
        _extract_label_words(attributes) & ADVERT_WORDS
    )


def _is_hidden(attributes: str) -> bool:
    attributes = attributes.lower()
    unquoted_tokens = QUOTED_VALUE_PATTERN.sub("", attributes).split()
    return (
        "hidden" in unquoted_tokens
        or "hidden=" in unquoted_tokens
        or bool(HIDDEN_PATTERN.search(attributes))
    )
