"""Leaf block features for the content extractor, derived from ancestor tags and attributes and from text statistics."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile, islice

from fleetpulse.llm.page_blocks import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    Page,
    lowest_common_ancestor,
)

# Keywords commonly found in class names, ids and ARIA roles, grouped by the page region they indicate.
REGION_KEYWORDS = {
    "content": "article content entry main post story text body prose".split(),
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar skip".split(),
    "head": "header masthead logo branding".split(),
    "foot": "footer foot contentinfo copyright colophon legal".split(),
    "sidebar": "sidebar side aside complementary widget widgets rail related recommended popular trending".split(),
    "notice": "cookie cookies consent gdpr notice banner alert popup modal overlay dialog disclaimer paywall".split(),
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion".split(),
    "tools": "newsletter subscribe subscription signup login search form share sharing social tags".split(),
    "comment": "comment comments reply replies respond responses discussion disqus feedback".split(),
}
# Semantic tags that identify a region on their own.
TAG_TO_REGION = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "head",
    "footer": "foot",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "tools",
    "search": "tools",
}
# Words that form compounds with the region keywords, as in "topnav" and "adbox".
_FILLER_WORDS = "top bottom left right sub page site user reader box bar area list block slot unit wrap wrapper".split()

_KEYWORD_TO_REGION = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words
}
_BOILERPLATE_FEATURES = frozenset(
    f"in:{region}" for region in REGION_KEYWORDS if region not in ("content", "head")
)
_CONTAINER_TAGS = frozenset(
    "article body center div form html main section td".split()
) | {""}
_INFORMATIVE_TAGS = BLOCK_TAGS - {"html", "body"}

_KNOWN_WORD = "|".join([*_KEYWORD_TO_REGION, *_FILLER_WORDS, "container", "section"])
_COMPOUND_WORD = re.compile(f"({_KNOWN_WORD})??({_KNOWN_WORD})")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:tag|category|has|no|with|without)[-_]\S*|\S+[-_](?:open|closed|enabled)\b)"
)
_BOILERPLATE_PHRASE = re.compile(
    "©|copyright|rights reserved|cookie|privacy|subscri|sign up|log in|advert|sponsor|reply"
)
_TRAILING_SECTION_HEADING = re.compile(
    "comments|commentaires|comentarios|kommentare|responses|replies|related|also like"
)
_PROSE_CHARACTERS = 80
_SHORT_TEXT_CHARACTERS = 240


def extract_block_features(page: Page) -> list[tuple[str, ...]]:
    """Return the names of the active features for each block. Names come from a fixed set, independent of the page.

    The first feature describes the transition from the previous block: whether the two share a zone and a parent.
    """
    ancestor_features = _ancestor_features(page)
    candidates = [
        block
        for block, inherited in zip(page.blocks, ancestor_features)
        if "aside" not in inherited
    ]
    headline = _find_headline(page, candidates)
    subtree_roots = _find_main_container(page, candidates), *_find_story_and_article(
        headline, candidates
    )
    main, story, article = (
        _subtree_elements(page, element) for element in subtree_roots
    )
    content_mask = [
        ("in:content" in inherited or "wrapper:content" in inherited)
        and "aside" not in inherited
        for inherited in ancestor_features
    ]
    features = []
    position = "before" if headline else "none"
    has_content = any(content_mask)
    previous = None
    page_features = (
        ("fragment",)
        if headline is None and _is_unstructured_page(page, ancestor_features)
        else ()
    )
    for block, inherited, is_content in zip(
        page.blocks, ancestor_features, content_mask
    ):
        element = block.element
        if block is headline or position == "at":
            position = "at" if block is headline else "after"
        if (
            position == "after"
            and element.block_tag in HEADING_TAGS
            and _matches_short_text(block, _TRAILING_SECTION_HEADING)
        ):
            position = "appendix"
        region = f"region:{element in main}:{element in story if story else None}"
        tag = f"tag:{element.block_tag}"
        in_content = f"marked:{has_content}:{is_content}"
        in_article = f"article:{element in article if article else None}"
        if article and element not in article and "in:<article>" in inherited:
            in_article = "article:other"
        zone = f"{in_content}:{in_article}:{region}:{'aside' in inherited}"
        transition = (
            f"step:{zone == previous[0]}:{element.parent is previous[1]}"
            if previous
            else "step:first"
        )
        context = (
            in_content,
            in_article,
            f"{in_content}:{in_article}",
            zone,
            f"headline:{position}",
            region,
            tag,
            f"{region}:{tag}",
        )
        features.append(
            (transition, *inherited, *context, *page_features, *_text_features(block))
        )
        previous = zone, element.parent
    return features


def _ancestor_features(page: Page) -> list[tuple[str, ...]]:
    """Return the features each block inherits from its ancestors, plus ``aside`` if one is a boilerplate region."""
    wrappers = _find_wrappers(page)
    features_by_element: dict[Element | None, tuple[str, ...]] = {None: ()}
    for element in page.elements:
        inherited, prefix = features_by_element[element.parent], (
            "wrapper" if element in wrappers else "in"
        )
        features = [f"{prefix}:{feature}" for feature in _element_features(element)]
        features += ["aside"] if _BOILERPLATE_FEATURES.intersection(features) else []
        features_by_element[element] = inherited + tuple(
            feature for feature in features if feature not in inherited
        )
    return [features_by_element[block.element] for block in page.blocks]


def _is_unstructured_page(page: Page, ancestor_features: list[tuple[str, ...]]) -> bool:
    """Return whether the page has no labelled regions and every block has a link density below 50%."""
    has_regions = any(
        feature.partition(":")[2] in REGION_KEYWORDS
        for features in set(ancestor_features)
        for feature in features
    )
    return not has_regions and all(
        2 * block.linked < len(block.text) for block in page.blocks
    )


def _element_features(element: Element) -> list[str]:
    """Return the element's tag if it is block-level, and the page regions implied by its tag, class, id and role."""
    regions = [TAG_TO_REGION.get(element.tag)]
    if element.names:
        matches = (
            _COMPOUND_WORD.fullmatch(word.lower())
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", element.names))
        )
        regions += [
            _KEYWORD_TO_REGION.get(keyword)
            for match in matches
            if match
            for keyword in match.groups()
        ]
    return [f"<{element.tag}>"] * (element.tag in _INFORMATIVE_TAGS) + [
        region for region in dict.fromkeys(regions) if region
    ]


def _find_wrappers(page: Page) -> set[Element]:
    """Find layout wrappers, which enclose a headline and most of the text, or the article with the only headline.

    A form tag or "sidebar-layout" class on a wrapper does not indicate boilerplate.
    """
    char_counts, anchor_ancestors = Counter(), set()
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    headlines = [element for element in page.elements if element.tag == "h1"]
    anchor_tags = ("h1" if headlines else "article", "main", "body")
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
        if element.tag in anchor_tags or element in anchor_ancestors:
            anchor_ancestors.add(element.parent)
    total_chars = char_counts.pop(None)
    headline_ancestors = _iter_ancestors(headlines[0] if len(headlines) == 1 else None)
    article_ancestors = islice(
        dropwhile(
            lambda element: element.tag not in ("article", "main"), headline_ancestors
        ),
        1,
        None,
    )
    return {
        element for element in article_ancestors if element.tag not in TAG_TO_REGION
    } | {
        element
        for element, num_chars in char_counts.items()
        if num_chars == total_chars
        or (
            2 * num_chars > total_chars
            and element in anchor_ancestors
            and "comment" not in _element_features(element)
        )
    }


def _find_headline(page: Page, candidates: list[Block]) -> Block | None:
    """Return the longest heading contained in the page title, falling back to the first of the highest level.

    Headings inside a site header rank last.
    """
    title = page.title if len(page.title) <= _SHORT_TEXT_CHARACTERS else ""

    def score_heading(heading: Block) -> tuple:
        features = {
            feature
            for element in islice(_iter_ancestors(heading.element), 4)
            for feature in _element_features(element)
        }
        is_site_name = "head" in features and "content" not in features
        title_match_length = len(heading.text) * (heading.text in title)
        return (
            not is_site_name,
            title_match_length,
            not heading.linked,
            heading.element.block_tag == "h1",
        )

    # Skip linked h2 headings, which are teasers for other pages.
    headings = (
        b
        for b in candidates
        if b.element.block_tag == "h1" or (b.element.block_tag == "h2" and not b.linked)
    )
    return max(headings, key=score_heading, default=None)


def _find_main_container(page: Page, candidates: list[Block]) -> Element:
    """Return the container with the most non-link text, counting its own blocks and those of its child containers."""
    nearest_container: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        nearest_container[element] = (
            element
            if element.tag in _CONTAINER_TAGS
            else nearest_container[element.parent]
        )
    scores = Counter({page.elements[0]: 0})
    for block in candidates:
        container = nearest_container[block.element]
        non_link_chars = len(block.text) - block.linked
        scores[container] += 3 * non_link_chars
        scores[nearest_container[container.parent]] += 2 * non_link_chars
    return max(scores, key=scores.get)


def _find_lead_paragraph(
    headline: Block | None, candidates: list[Block]
) -> Block | None:
    """Return the first prose block after the headline, or the headline itself if there is none."""
    following_blocks = islice(
        dropwhile(lambda block: block is not headline, candidates), 1, None
    )
    return next(
        (
            block
            for block in following_blocks
            if len(block.text) - block.linked > _PROSE_CHARACTERS
        ),
        headline,
    )


def _find_story_and_article(
    headline: Block | None, candidates: list[Block]
) -> tuple[Element | None, Element | None]:
    """Return the lowest common ancestor of the headline and lead paragraph, and the ``article`` around the headline."""
    if headline is None:
        return None, None
    story = lowest_common_ancestor(
        headline.element, _find_lead_paragraph(headline, candidates).element
    )
    return story, next(
        (
            element
            for element in _iter_ancestors(headline.element)
            if element.tag == "article"
        ),
        None,
    )


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _subtree_elements(page: Page, root: Element | None) -> set[Element]:
    subtree = {root} - {None}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _matches_short_text(block: Block, pattern: re.Pattern) -> bool:
    return len(block.text) <= _SHORT_TEXT_CHARACTERS and bool(
        pattern.search(block.text.lower())
    )


def _text_features(block: Block) -> tuple[str, ...]:
    text = block.text
    return (
        f"length:{min(len(text).bit_length(), 10)}",
        f"links:{-(-4 * block.linked // len(text))}",
        f"sentence:{text[-1] in '.!?…。”'}",
        f"stock:{_matches_short_text(block, _BOILERPLATE_PHRASE)}",
    )
