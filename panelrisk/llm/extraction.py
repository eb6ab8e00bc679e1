"""Main-text extraction using per-host voting on DOM paths.

Scoring a single page is unreliable: its article may be shorter than its comment section. However, a host generates its
pages from a few templates. Each page therefore votes for the DOM path of its highest-scoring container, Spark
aggregates the votes per host, and a second pass extracts each page's text at the top-voted paths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from panelrisk.llm.batches import make_sliced_udf
from panelrisk.llm.html_blocks import Element, parse_elements
from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise

# Keep only the last segments of a container's DOM path, to bound its length regardless of nesting depth.
_MAX_PATH_DEPTH = 8
_MAX_PATH_SEGMENT_CHARS = 40
# Fraction of a container's score propagated to its parent, and the score multiplier for each article signal.
_SCORE_PROPAGATION_FACTOR = 0.6
_ARTICLE_BOOST = 3.0
# The lead paragraph is the first element after the headline with at least this many characters of prose.
_LEAD_CHARS = 80
# An element containing the headline and at least this many characters is a page wrapper, regardless of its name.
_WRAPPER_CHARS = 250
_MIN_MENU_LINKS = 3
# Generic sibling containers are excluded if their text weight is below this fraction of the best container's.
_MIN_RELATIVE_SCORE = 0.2
_GENERIC_TAGS = ("body", "div", "td")


class Page:
    """A page's candidate article containers, scored by the amount of text outside links and boilerplate."""

    def __init__(self, html: str) -> None:
        elements = parse_elements(html)
        _reclassify_boilerplate(elements)
        excluded = set()
        for element in elements:
            if element.is_furniture or element.is_unread or element.parent in excluded:
                excluded.add(element)
        elements = [element for element in elements if element not in excluded]

        self._weights: dict[Element | None, float] = defaultdict(float)
        for element in reversed(elements):
            self._weights[element] += element.prose + element.linked / 10
            self._weights[element.parent] += self._weights[element] * (
                _SCORE_PROPAGATION_FACTOR if element.is_container else 1
            )
        self._containers = [element for element in elements if element.is_container]
        self._headline = self._lead = None
        for element in elements:
            if element.tag == "h1":
                self._headline = element
            elif self._headline and element.prose >= _LEAD_CHARS:
                self._lead = _find_container(element)
                break

    def _score(self, container: Element) -> float:
        num_signals = (
            container.is_article
            + (container.tag == "article")
            + (container is self._lead)
        )
        return self._weights[container] * _ARTICLE_BOOST**num_signals

    def best_path(self) -> str | None:
        """Return the DOM path of the highest-scoring container, or of its enclosing ``<article>`` if it has one."""
        best = max(self._containers, key=self._score)
        article = next(
            (element for element in _ancestor_chain(best) if element.tag == "article"),
            best,
        )
        return _dom_path(article) if self._weights[best] else None

    def main_text(self, host_paths: Sequence[str]) -> str:
        """Extract the text at the first matching host path, falling back to the page's own best path.

        A path to a generic container can match any template by chance, so it does not override a marked article.
        """
        containers_by_path = defaultdict(list)
        for container in self._containers:
            containers_by_path[_dom_path(container)].append(container)
        page_best = containers_by_path[self.best_path()]
        matches = (
            containers_by_path[path]
            for path in host_paths
            if path in containers_by_path
        )
        if page_best and page_best[0].is_article:
            matches = (
                group
                for group in matches
                if group[0].step not in _GENERIC_TAGS
                or page_best[0] in _ancestor_chain(group[0])
            )
        containers = next(matches, page_best)
        return (
            " ".join(filter(None, (part.text() for part in self._parts(containers))))
            if containers
            else ""
        )

    def _parts(self, containers: list[Element]) -> list[Element]:
        """Return the best container, plus similar siblings and an adjacent headline unless it is a whole article."""
        best = max(containers, key=self._score)
        headline_ancestors = _ancestor_chain(self._headline)
        if best in headline_ancestors or best.tag == "article":
            return [best]
        min_weight = (
            _MIN_RELATIVE_SCORE * self._weights[best]
            if best.step in _GENERIC_TAGS
            else 0
        )
        parts = [
            part
            for part in containers
            if part.parent is best.parent and self._weights[part] >= min_weight
        ]
        has_headline = (
            best.parent
            in headline_ancestors[: 3 if best.parent and best.parent.parent else 2]
        )
        return (
            [self._headline, *parts]
            if has_headline and set(parts).isdisjoint(headline_ancestors)
            else parts
        )


def _find_container(element: Element) -> Element:
    while not element.is_container:
        element = element.parent
    return element


def _ancestor_chain(element: Element | None, max_depth: int = -1) -> list[Element]:
    ancestors = []
    while element and len(ancestors) != max_depth:
        ancestors.append(element)
        element = element.parent
    return ancestors


def _dom_path(container: Element) -> str:
    return ">".join(
        element.step[:_MAX_PATH_SEGMENT_CHARS]
        for element in reversed(_ancestor_chain(container, _MAX_PATH_DEPTH))
    )


def _reclassify_boilerplate(elements: list[Element]) -> None:
    """Correct name-based boilerplate flags using content: flag unnamed menus, and unflag wrappers and headlines."""
    prose_chars = Counter()
    link_counts = Counter()
    content_ancestors = set()
    for element in reversed(elements):
        prose_chars[element] += element.prose
        if element in content_ancestors and element.tag not in (
            "aside",
            "footer",
            "nav",
        ):
            is_article_header = element.parent is not None and element.parent.is_article
            element.is_furniture &= not is_article_header and (
                prose_chars[element] < _WRAPPER_CHARS or element.tag == "header"
            )
        elif (
            element.tag in ("div", "ol", "td", "ul")
            and link_counts[element] >= _MIN_MENU_LINKS
        ):
            # A menu has at most one separator character between links.
            element.is_furniture |= prose_chars[element] <= link_counts[element]
        if not (element.is_furniture or element.is_unread):
            prose_chars[element.parent] += prose_chars[element]
            link_counts[element.parent] += link_counts[element] + (element.tag == "a")
            if element in content_ancestors or element.tag in ("h1", "main"):
                content_ancestors.add(element.parent)


def _host(url_col: str) -> Column:
    hostname = regexp_extract(
        url_col, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]{1,253})", 1
    )
    return nullif(lower(hostname), lit(""))


def learn_host_paths(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_votes: int = 2,
    min_share: float = 0.25,
) -> DataFrame:
    """Return the ``paths`` that meet the vote thresholds for each ``host``, sorted by votes descending, then path."""

    def find_best_paths(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [Page(html).best_path() for html in html_batch.to_pylist()], pa.string()
        )

    votes_df = pages.select(
        _host(url_col).alias("host"), col(html_col).alias("html")
    ).dropna()
    votes_df = votes_df.select(
        "host", make_sliced_udf(find_best_paths, "string")("html").alias("path")
    )
    # Materialise before filtering, or Spark would parse each page twice: once for the filter and once for the count.
    vote_counts_df = materialise(votes_df.groupBy("host", "path").count()).dropna()
    host_totals_df = vote_counts_df.groupBy("host").agg(F.sum("count").alias("turnout"))
    ranked_paths = sort_array(collect_list(struct(-col("count"), "path")))
    return materialise(
        join_lookup(
            vote_counts_df.filter(col("count") >= min_votes),
            host_totals_df,
            ["host"],
            frequency="turnout",
        )
        .filter(col("count") >= min_share * col("turnout"))
        .groupBy("host", "turnout")
        .agg(ranked_paths["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    paths: DataFrame | None = None,
) -> DataFrame:
    """Add or overwrite ``text`` with the article text, excluding menus, adverts, notices, comments, scripts and markup.

    Pages are parsed in full regardless of length or depth. Null pages, empty pages and pages without an article yield
    an empty string. A page with no host or no matching host path falls back to its own best container. Duplicate rows
    each vote and each produce an output row, and empty input gives empty output.

    Args:
        paths: Output of :func:`learn_host_paths`, e.g. from an earlier crawl. Learned from ``pages`` by default.
    """

    def extract(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        texts = (
            Page(html.as_py() or "").main_text(host_paths.as_py() or ())
            for html, host_paths in zip(html_batch, paths_batch)
        )
        return pa.array(texts, pa.string())

    paths = learn_host_paths(pages, url_col, html_col) if paths is None else paths
    keyed_df = pages.select(_host(url_col).alias("host"), struct("*").alias("page"))
    keyed_df = join_lookup(
        keyed_df, paths, ["host"], "left", frequency="turnout", row_width=48
    )
    text = arrow_udf(extract, "string")(col("page")[html_col], "paths")
    return keyed_df.select(col("page").withField("text", text).alias("page")).select(
        "page.*"
    )
