"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by its ratio of non-link characters to tags. The ratios are smoothed with a
Gaussian kernel and split into dense and sparse lines by k-means (k = 2). The main content is the
region with the most dense text, expanded to its enclosing element to keep headings and short
paragraphs. Lines that the markup identifies as a menu, advert or comment get a ratio of zero.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.batches import limit_arrow_batch_size, lengths_to_offsets
from promolake.llm.columns import with_struct_fields
from promolake.llm.html_lines import (
    ARTICLE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)

# Lines with a smaller share of non-link text than this are treated as links.
_MIN_NON_LINK_SHARE = 0.3

# Score multiplier for a region with the page title, and the share of the best region's score needed to merge with it.
_TITLE_WEIGHT = 4
_MIN_SIBLING_SHARE = 0.2

# Size limits for detecting comments and teasers, in characters and lines respectively.
_MAX_BYLINE_CHARS = 60
_MAX_POST_LINES = 6


def with_main_text(
    pages: DataFrame, html: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add `text`, each page's main content blocks joined by blank lines, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. `sigma` is the
    smoothing width in lines. Pages that are null, empty or have no main content give an empty string.
    Long pages are not truncated, and malformed HTML is parsed on a best-effort basis. Ties go to the
    first region. Duplicate rows are kept, an existing `text` column is overwritten, and empty input
    returns no rows. Supports streaming DataFrames.
    """
    offsets = np.arange(-np.ceil(3 * sigma), np.ceil(3 * sigma) + 1)
    kernel = np.exp(-(offsets**2) / (2 * sigma**2))

    @F.arrow_udf("string")
    def main_text(sources: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_main_text(source or "", kernel)
                for source in sources.to_pylist()
            ],
            pa.string(),
        )

    return with_struct_fields(
        limit_arrow_batch_size(pages), F.struct(main_text(html).alias("text"))
    )


def find_dense_lines(ratios: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Smooth the ratios and return a mask of the upper of two clusters, with the lower centroid fixed at zero.

    Ratios are log-scaled so that one very long paragraph doesn't make the others look sparse.
    """
    smoothed = np.convolve(np.log1p(ratios), kernel / kernel.sum())[len(kernel) // 2 :][
        : len(ratios)
    ]
    is_dense = np.ones(len(ratios), bool)
    while (
        in_upper_cluster := is_dense & (smoothed >= smoothed[is_dense].mean() / 2)
    ).sum() < is_dense.sum():
        is_dense = in_upper_cluster
    return is_dense


def _extract_main_text(html: str, kernel: np.ndarray) -> str:
    lines, elements = parse_lines(html)
    if not lines:
        return ""
    char_counts = np.array(
        [
            line.plain_chars
            * (line.plain_chars >= _MIN_NON_LINK_SHARE * len(line.text))
            for line in lines
        ]
    )
    is_candidate = _find_candidate_lines(lines, elements, char_counts)
    char_counts *= is_candidate
    is_dense = find_dense_lines(char_counts / [line.n_tags for line in lines], kernel)
    if not char_counts[is_dense].any():
        return ""

    first, end = _find_content_span(lines, char_counts, is_dense)
    is_prose = np.array(
        [line.element.tag == "p" or line.element.tag in HEADING_TAGS for line in lines]
    )
    is_content = (char_counts > 0) | is_candidate & is_dense & is_prose
    indices = [i for i in range(first, end) if is_content[i]]
    # Drop trailing headings whose following lines were all filtered out.
    while (
        len(indices) > 1
        and indices[-1] < end - 1
        and lines[indices[-1]].element.tag in HEADING_TAGS
    ):
        indices.pop()
    return "\n\n".join(lines[i].text for i in indices)


def _find_candidate_lines(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to article elements if any of them contain text."""
    is_title = np.array([line.element.tag == "h1" for line in lines])
    is_candidate = ~_element_line_mask(
        _find_boilerplate(lines, elements, char_counts, is_title), len(lines)
    )
    outside_posts = is_candidate & ~_element_line_mask(
        _find_comments_and_teasers(lines, elements, char_counts), len(lines)
    )
    if char_counts[outside_posts & ~is_title].any():
        is_candidate = outside_posts

    title_mask = is_candidate & is_title
    articles = [el for el in elements if el.tag in ARTICLE_TAGS]
    count_titles = _make_element_summer(title_mask)
    in_titled_article = is_candidate & _element_line_mask(
        [el for el in articles if el.tag == "article" and count_titles(el)], len(lines)
    )
    if char_counts[in_titled_article & ~is_title].any():
        return in_titled_article
    in_article = is_candidate & _element_line_mask(articles, len(lines))
    if title_mask.any() and not title_mask[in_article].any():
        # Article elements that lack the title and hold little of the text are teasers, not the main article.
        return (
            in_article | title_mask
            if 2 * char_counts[in_article].sum() >= char_counts[is_candidate].sum()
            else is_candidate
        )
    return in_article if char_counts[in_article].any() else is_candidate


def _find_boilerplate(
    lines: list[Line],
    elements: list[Element],
    char_counts: np.ndarray,
    is_title: np.ndarray,
) -> list[Element]:
    """Return the elements flagged as boilerplate, except those that contain the article or its title."""
    count_chars = _make_element_summer(char_counts)
    count_titles = _make_element_summer(is_title)
    count_headings = _make_element_summer(
        [line.element.tag in HEADING_TAGS for line in lines]
    )
    body = elements[0]
    main = next((el for el in elements if el.tag == "main" and el.end > el.first), None)

    def is_page_wrapper(element: Element) -> bool:
        if main is not None:
            return element.first <= main.first and main.end <= element.end
        if count_titles(element):
            return 2 * count_chars(element) > count_chars(body)
        return (
            element.container is element
            and count_headings(element) > 0
            and element.end - element.first == len(lines)
        )

    def is_article_header(element: Element) -> bool:
        if (
            element.tag != "header"
            or element.end == len(lines)
            or not count_titles(element) == count_titles(body) == 1
        ):
            return False
        next_element = lines[element.end].element
        return (
            next_element.tag == "p" and next_element.outer is element.outer is not body
        )

    return [
        el
        for el in elements
        if el.is_furniture and not is_page_wrapper(el) and not is_article_header(el)
    ]


def _find_comments_and_teasers(
    lines: list[Line], elements: list[Element], char_counts: np.ndarray
) -> list[Element]:
    """Detect unlabelled comments and teasers: matching siblings that each have a link or byline followed by text."""

    def is_post(element: Element) -> bool:
        if (
            element.end - element.first > _MAX_POST_LINES
            or not char_counts[element.first + 1 : element.end].any()
        ):
            return False
        element_lines = lines[element.first : element.end]
        is_byline = (
            element_lines[0].element.tag not in PROSE_TAGS
            and len(element_lines[0].text) <= _MAX_BYLINE_CHARS
        )
        return (is_byline or not char_counts[element.first]) and all(
            line.element.tag != "h1" for line in element_lines
        )

    sibling_groups = defaultdict(list)
    for element in elements:
        if element.end - element.first > 1 and element.tag in ("div", "article", "li"):
            sibling_groups[element.outer, element.tag, element.classes].append(element)
    return [
        el
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(is_post, group))
        for el in group
    ]


def _find_content_span(
    lines: list[Line], char_counts: np.ndarray, is_dense: np.ndarray
) -> tuple[int, int]:
    """Return the start (inclusive) and end (exclusive) line indices of the main content."""
    containers = {
        i: _find_container(lines[i]) for i in np.flatnonzero(char_counts).tolist()
    }
    title_containers = {
        container for i, container in containers.items() if lines[i].element.tag == "h1"
    }
    scores = Counter()
    for i, container in containers.items():
        scores[container] += int(char_counts[i] * is_dense[i])
    best = max(
        scores,
        key=lambda el: scores[el]
        * (_TITLE_WEIGHT if el in title_containers and el.outer else 1),
    )

    if best.outer is None:
        # Text directly under <body> has no enclosing element to define its span.
        indices = [i for i, container in containers.items() if container is best]
        tags = {i: lines[i].element.tag for i in indices}
        content_tag = tags[max(indices, key=lambda i: char_counts[i] * is_dense[i])]
        indices = [
            i
            for i in indices
            if tags[i] in PROSE_TAGS or is_dense[i] and tags[i] == content_tag
        ]
        return indices[0], indices[-1] + 1

    region = _expand_content_region(best, scores, best in title_containers)
    first = min(element.first for element in region)
    if lines[first].element.tag not in HEADING_TAGS and title_containers.isdisjoint(
        region
    ):
        # Include the headings just before the region, and any lead paragraph that follows the title.
        preceding = [
            (i, lines[i].element.tag) for i in reversed(containers) if i < first
        ]
        heading_indices = [
            i for i, _ in takewhile(lambda line: line[1] in HEADING_TAGS, preceding)
        ]
        title_indices = [
            i
            for i, tag in takewhile(lambda line: line[1] in PROSE_TAGS, preceding)
            if tag == "h1"
        ]
        first = min([first, *heading_indices, *title_indices[:1]])
    return first, max(element.end for element in region)


def _expand_content_region(
    best: Element, scores: Counter, has_title: bool
) -> list[Element]:
    """Return the top-scoring container plus the ancestors and matching siblings that are part of the same content."""

    def should_merge(other: Element) -> bool:
        return not has_title and scores[other] >= _MIN_SIBLING_SHARE * scores[best]

    region, ancestor = [best], best.outer
    while ancestor.outer is not None and region[-1].tag != "article":
        if ancestor.tag == "article" or should_merge(ancestor):
            region.append(ancestor)
        ancestor = ancestor.outer
    merge_all_siblings = best.tag == "section" or best.classes and not has_title
    for container in +scores:
        is_matching_sibling = (container.outer, container.tag, container.classes) == (
            best.outer,
            best.tag,
            best.classes,
        )
        if is_matching_sibling and (merge_all_siblings or should_merge(container)):
            region.append(container)
    return region


def _find_container(line: Line) -> Element:
    """Return the line's innermost container that is an article or spans multiple lines."""
    container = line.element.container
    while (
        container.outer is not None
        and container.tag not in ARTICLE_TAGS
        and container.end - container.first == 1
    ):
        container = container.outer
    return container


def _make_element_summer(line_values: Sequence[int]) -> Callable[[Element], int]:
    """Return a function that sums the given per-line values over an element's lines."""
    prefix_sums = lengths_to_offsets(line_values)
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _element_line_mask(elements: list[Element], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, int)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0
