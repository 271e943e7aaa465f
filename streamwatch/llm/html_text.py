"""Extract the main text of web pages by removing site templates and boilerplate.

Each block element's subtree is hashed and the hashes are counted per host. Subtrees that recur on
many of a host's pages are removed as site template (Gibson, Punera and Tomkins, "The Volume and
Evolution of Web Page Templates", 2005). Ads and comments vary between pages, so frequency counts
miss them; they and other boilerplate are detected by tag, role, class name or id instead.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from streamwatch.llm.batches import map_text_chunks, sanitize_text
from streamwatch.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    parse_attributes,
)
from streamwatch.workspace import materialize, scratch

# Tags, ARIA roles and class or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("""
    aside audio button canvas dialog footer form header menu nav object select svg template video
    """.split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    """.split())
# Class names that describe an element's context or topic, such as "has-sidebar".
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")

_HOST = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]+)"

# A link list exceeds this link density and has less than a sentence of non-link text.
_MAX_LINK_DENSITY = 0.7
_SENTENCE_CHARS = 80
_MAX_TEMPLATE_RATIO = 0.7


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as site template.

    A subtree must appear on at least ``min_pages`` pages and ``min_share`` of its host's pages.
    Inside article elements the stricter ``*_in_article`` thresholds apply, because articles quote
    each other. Pages with identical content are counted once.
    """

    min_pages: int = 3
    min_share: float = 0.4
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.75


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's ``html``.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    Templates are materialized with one row per host that has any. Spark broadcasts that table when
    it is small, and otherwise splits a hot host's pages with an adaptive skew join.

    Each input row produces one output row, including duplicates and null ids. Null or empty HTML
    produces empty text. Pages without a host have no template and are cleaned using markup only.
    Pages are never truncated, extra columns are ignored, and empty input gives empty output.
    """
    templates = find_site_templates(pages, rule)
    pages_with_host = pages.select("page_id", "url", "html", _host().alias("host"))
    text = map_text_chunks(
        _extract_page_texts,
        "string",
        sanitize_text("html"),
        col("anywhere"),
        col("around_articles"),
    )
    return pages_with_host.join(templates, "host", "left").select(
        "page_id", "url", text.alias("text")
    )


def find_site_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the template subtree hashes for each ``host``.

    Hashes in ``anywhere`` apply to the whole page, those in ``around_articles`` only outside
    articles. Counts are partially aggregated before the shuffle and keyed by host and hash, which
    avoids skew from hot hosts. A host has at most its mean number of blocks per page divided by
    ``min_share`` hashes.
    """
    hashes = map_text_chunks(_subtree_hashes, "array<long>", sanitize_text("html"))
    distinct_pages = (
        pages.filter(_host().isNotNull())
        .select(_host().alias("host"), hashes.alias("subtrees"))
        .distinct()
    )
    # Append a null sentinel to every page so the same aggregation also counts pages per host.
    subtree = explode(array_append("subtrees", lit(None))).alias("subtree")
    counts = (
        distinct_pages.select("host", subtree)
        .groupBy("host", "subtree")
        .agg(count("*").alias("n"))
        .filter(col("n") >= rule.min_pages)
    )
    with scratch(pages.sparkSession) as store:
        counts = store(counts, "subtree-counts")
        page_counts = counts.filter(col("subtree").isNull()).select(
            "host", col("n").alias("n_pages")
        )
        share = col("n") / col("n_pages")
        recurring = (
            counts.dropna().join(page_counts, "host").filter(share >= rule.min_share)
        )
        meets_article_min_pages = col("n") >= rule.min_pages_in_article
        applies_anywhere = meets_article_min_pages & (
            share >= rule.min_share_in_article
        )
        # Materialize first: grouping by host right after the join would prevent a skew join.
        templates = (
            store(recurring, "recurring-subtrees")
            .groupBy("host")
            .agg(
                collect_list(when(applies_anywhere, col("subtree"))).alias("anywhere"),
                collect_list(when(~applies_anywhere, col("subtree"))).alias(
                    "around_articles"
                ),
            )
        )
        return materialize(templates, "site-templates")


def extract_page_text(
    html: str, anywhere: Collection[int] = (), around_articles: Collection[int] = ()
) -> str:
    """Extract one page's text, removing boilerplate and subtrees with the given template hashes."""
    page = Page(html)
    content = _drop_boilerplate(page)
    articles = _find_outermost(content, _is_article)
    # Prefer articles that contain the headline; the others are teasers or comments.
    regions = [article for article in articles if article.has_landmark] or articles
    if regions:
        to_remove = _find_template_elements(regions, content, {*anywhere})
    else:
        template_hashes = {*anywhere, *around_articles}
        to_remove = _find_outermost(
            content, lambda el: _block_hash(el) in template_hashes or _is_link_list(el)
        )
    for element in to_remove:
        _clear_text(page, element)
    regions = regions or [_infer_article(page, content)]
    return " ".join(" ".join(_get_text(page, region) for region in regions).split())


def _host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))


def _subtree_hashes(pages: pa.Array) -> pa.Array:
    def hash_blocks(html: str) -> list[int]:
        return sorted(set(map(_block_hash, _drop_boilerplate(Page(html)))) - {None})

    return pa.array(map(hash_blocks, pages.to_pylist()), pa.list_(pa.int64()))


def _extract_page_texts(
    pages: pa.Array, anywhere: pa.Array, around_articles: pa.Array
) -> pa.Array:
    rows = zip(pages.to_pylist(), anywhere.to_pylist(), around_articles.to_pylist())
    texts = [
        extract_page_text(html, strict or (), loose or ())
        for html, strict, loose in rows
    ]
    return pa.array(texts, pa.string())


def _block_hash(element: Element) -> int | None:
    """Return the subtree hash of a block element, or None for any other element.

    Inline elements, such as a bold word, can recur without being part of a template.
    """
    return element.digest.intdigest() - (1 << 63) if element.tag in BLOCK_TAGS else None


def _drop_boilerplate(page: Page) -> list[Element]:
    """Clear elements marked as boilerplate in place and return the remaining elements with text."""
    content = page.elements[:1]
    skip_until = 0
    article_end = 0
    pre_end = 0
    for index, element in enumerate(page.elements[1:], start=1):
        if element.first < skip_until or not element.n_chars:
            continue
        # Some sites wrap the whole page in a form, or name the wrapper after its sidebar.
        wraps_page = element.has_landmark and 2 * element.n_chars > content[0].n_chars
        if wraps_page or element.first < pre_end or not _is_boilerplate(element):
            content.append(element)
            article_end = max(article_end, element.end if _is_article(element) else 0)
            pre_end = max(pre_end, element.end if element.tag == "pre" else 0)
            continue
        is_article_header = element.first < article_end and (
            element.tag == "header" or element.has_landmark
        )
        headline = _headline(page, index) if is_article_header else ""
        _clear_text(page, element)
        page.parts[element.first], skip_until = headline, element.end
    return content


def _headline(page: Page, index: int) -> str:
    end = bisect_left(
        page.elements, page.elements[index].end, key=lambda element: element.first
    )
    headings = _find_outermost(
        page.elements[index:end], lambda element: element.tag in HEADING_TAGS
    )
    return " ".join(_get_text(page, heading) for heading in headings)


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, raw_attributes: str) -> str:
    """Classify a start tag as ``furniture`` (boilerplate), ``article``, ``main`` or ``""``."""
    attributes = parse_attributes(_CAMEL_CASE_BOUNDARY.sub("-", raw_attributes))
    role = attributes.get("role", tag)
    if role == "main" or tag in ("html", "body"):
        return "main" if role == "main" else ""
    class_and_id = _MODIFIER_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    tokens = set(re.findall("[a-z]+", class_and_id))
    if tag in HEADING_TAGS or tag in ("thead", "tr", "th"):
        tokens.discard("header")
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or tokens & _BOILERPLATE_NAMES
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        return "furniture"
    return (
        "article"
        if role == "article" or attributes.get("itemprop") == "article-body"
        else ""
    )


def _is_boilerplate(element: Element) -> bool:
    return _classify_tag(element.tag, element.raw_attributes) == "furniture"


def _is_article(element: Element) -> bool:
    return _classify_tag(element.tag, element.raw_attributes) == "article"


def _is_main(element: Element) -> bool:
    return _classify_tag(element.tag, element.raw_attributes) == "main"


def _is_link_list(element: Element) -> bool:
    return (
        element.tag in ("ul", "ol", "div", "td", "p")
        and not element.has_landmark
        and element.n_link_chars > _MAX_LINK_DENSITY * element.n_chars
        and element.n_chars - element.n_link_chars < _SENTENCE_CHARS
    )


def _find_template_elements(
    regions: Sequence[Element],
    content: Sequence[Element],
    template_hashes: Collection[int],
) -> list[Element]:
    """Find the template elements inside ``regions``.

    Returns an empty list if they make up most of the text, as happens with near-duplicate pages.
    """
    region_starts = [region.first for region in regions]

    def is_template_in_region(element: Element) -> bool:
        index = bisect_right(region_starts, element.first)
        return (
            _contains(regions[index - 1], element)
            and _block_hash(element) in template_hashes
        )

    matches = _find_outermost(content, is_template_in_region)
    template_chars, total_chars = (
        sum(element.n_chars for element in elements) for elements in (matches, regions)
    )
    return matches if template_chars < _MAX_TEMPLATE_RATIO * total_chars else []


def _infer_article(page: Page, content: Sequence[Element]) -> Element:
    """Return the headline's innermost ancestor that contains most of the text.

    Used as a fallback when the markup declares no article.
    """
    root = next(filter(_is_main, content), content[0])
    char_offsets = [0, *accumulate(len(part.strip()) for part in page.parts)]

    def count_chars(element: Element) -> int:
        return char_offsets[element.end] - char_offsets[element.first]

    candidates = [
        element
        for element in content
        if _contains(root, element) and count_chars(element)
    ]
    headline = next((element for element in candidates if element.tag == "h1"), root)
    threshold = max(count_chars(headline), count_chars(root) / 2)
    ancestors = (
        el
        for el in reversed(candidates)
        if _contains(el, headline) and count_chars(el) > threshold
    )
    return next(ancestors, root)


def _contains(outer: Element, inner: Element) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end


def _find_outermost(
    elements: Sequence[Element], predicate: Callable[[Element], bool]
) -> list[Element]:
    matches: list[Element] = []
    for element in elements:
        if (not matches or element.first >= matches[-1].end) and predicate(element):
            matches.append(element)
    return matches


def _get_text(page: Page, element: Element) -> str:
    return "".join(page.parts[element.first : element.end])


def _clear_text(page: Page, element: Element) -> None:
    page.parts[element.first : element.end] = [""] * (element.end - element.first)
