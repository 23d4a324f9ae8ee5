"""Content extraction by composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links. The node with the highest sum of child
densities is the article's core. The minimum density on the path from the core to the body is the
threshold: neighbouring nodes must reach it to be included, and low-density `div`s and link lists
inside the article are removed.

Density alone cannot distinguish a long comment or cookie notice from prose. Elements whose tag or
role marks them as boilerplate are therefore never output, and boilerplate keywords in class names
down-weight a density.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from payrank.llm.html.dom import HEADING_TAGS, TEXT_BLOCK_TAGS, Node, parse_page
from payrank.llm.texts import Columns, map_texts

# Multiplier for density sums in the title's block, so a long comment thread does not outscore it.
TITLE_BONUS = 4

# Additional multiplier inside `main`, applied again in a titled `article` with more than a lead.
TAG_BONUS = 4

# Boilerplate with a non-`h1` title is treated as a page wrapper above this ratio of non-link text.
WRAPPER_TEXT_RATIO = 0.9

# Lower bound on a page's link ratio. Without it, short texts on link-free pages would be dense.
MIN_LINK_RATIO = 0.05

# A `div` in the article needs one text run with this fraction of the median paragraph density.
BOX_THRESHOLD_RATIO = 0.5

# A paragraph, heading or cell with more links than this may be a link list.
MAX_LINKS_IN_PROSE = 2

_TEXT_FLOW_TAGS = TEXT_BLOCK_TAGS - {"ul", "ol", "dl"} | {"td", "th", "tr"}
_STRUCTURED_CONTENT_TAGS = {
    "blockquote",
    "dl",
    "figure",
    "h1",
    "ol",
    "pre",
    "table",
    "ul",
}
_TABLE_STRUCTURE_TAGS = ("table", "tbody", "thead", "tr")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments?|replies)( ?\(\d+\))?:?"
    r"|\d+ responses?|leave a (comment|reply)",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, keep: Columns = ("page_id", "url")
) -> DataFrame:
    """Extract the main `text` and its length, `n_chars`, from each row's full `html`.

    Rows are processed independently, so duplicate rows and null ids each produce a result. Null or
    empty html, or a page with only boilerplate, yields an empty string. Malformed markup is
    repaired on a best-effort basis. Ties between density sums go to the first subtree. Only the
    columns in `keep` are passed through, and an empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, list]:
        texts = list(map(main_text, html_batch.to_pylist()))
        return {"text": texts, "n_chars": list(map(len, texts))}

    return map_texts(
        pages, extract_batch, "text string, n_chars bigint", keep, text="html"
    )


class DensityAnalysis(NamedTuple):
    """Per-node weighted densities and child density sums, with the derived core and threshold."""

    densities: list[float]
    sums: list[float]
    core: Node
    threshold: float


def main_text(html: str) -> str:
    """Return the article's whitespace-normalized blocks in order, separated by blank lines."""
    nodes = parse_page(html)
    _mark_boilerplate(nodes)
    title, article = _find_main_title(nodes)
    densities, density_sums, core, threshold = analysis = analyse_text_density(
        nodes, title, article
    )
    is_dense = [density >= threshold for density in densities]
    for node in nodes[1:]:
        is_likely_boilerplate = node.weight < 1 and not is_dense[node.number]
        node.is_furniture |= node.parent.is_furniture or is_likely_boilerplate

    roots = _collect_article_subtrees(core, nodes, is_dense)
    if article in roots:
        roots.update(
            _find_continuation_siblings(
                article, nodes, density_sums, densities, threshold
            )
        )
    elif article and _is_teaser(article, title, roots, nodes):
        roots.discard(title)
    elif article:
        roots.add(article)

    selected = set()
    low_density_divs = _find_low_density_divs(nodes, analysis)
    for node in nodes:
        is_noise = (
            node in low_density_divs
            or not is_dense[node.number]
            and _is_link_list(node, nodes)
        )
        if node in roots or node.parent in selected and not is_noise:
            selected.add(node)
    runs = [
        node
        for node in nodes
        if node.text and node in selected and not node.is_furniture
    ]
    has_non_link_text = any(run.link_chars < run.chars for run in runs)
    return "\n\n".join(run.text for run in runs) if has_non_link_text else ""


def analyse_text_density(
    nodes: list[Node], title: Node | None = None, article: Node | None = None
) -> DensityAnalysis:
    """Find the core node and the density threshold.

    A node's weight applies to its whole subtree, unless that subtree contains the core.
    """
    raw_densities = [composite_density(node, nodes[0]) for node in nodes]

    def apply_weights() -> list[float]:
        weights = [1.0]
        for node in nodes[1:]:
            weights.append(weights[node.parent.number] * node.weight)
        return [weight * density for weight, density in zip(weights, raw_densities)]

    density_sums = [0.0] * len(nodes)
    for node, density in zip(nodes[1:], apply_weights()[1:]):
        density_sums[node.parent.number] += 0 if node.is_furniture else density
    core = _find_core_node(nodes, density_sums, title, article)
    for node in _iter_path_to_body(core):
        node.weight = 1.0
    return DensityAnalysis(
        apply_weights(),
        density_sums,
        core,
        min(raw_densities[node.number] for node in _iter_path_to_body(core)),
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled up where links are rare and towards 0 where frequent."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    node_link_term = node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    page_link_term = max(body.link_chars / body.chars, MIN_LINK_RATIO) * node.chars
    base = math.log(node_link_term + page_link_term + math.e)
    inverse_link_ratio = node.chars / link_chars * tags / max(node.link_tags, 1)
    return node.chars / tags * math.log(inverse_link_ratio, base)


def _iter_path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _is_mostly_links(node: Node) -> bool:
    return 2 * node.link_chars > node.chars


def _is_link_list(node: Node, nodes: list[Node]) -> bool:
    """Return whether the node is mostly links, excluding linked headings and linked prose."""
    block = node.parent if node.text else node
    is_prose = block.tag in _TEXT_FLOW_TAGS and node.link_tags <= MAX_LINKS_IN_PROSE
    return _is_mostly_links(node) and not is_prose and not _is_heading_only(node, nodes)


def _is_heading_only(node: Node, nodes: list[Node]) -> bool:
    first_child = nodes[min(node.number + 1, node.end - 1)]
    return first_child.tag in HEADING_TAGS and first_child.chars == node.chars


def _find_low_density_divs(nodes: list[Node], analysis: DensityAnalysis) -> set[Node]:
    """Return the `div`s that contain no text dense enough to be article content.

    A `div` is exempt if it wraps structured content such as a table, or if its depth and classes
    match those of a `div` with dense text, since some pages wrap every paragraph.
    """
    densities, _, core, threshold = analysis
    runs = [node for node in nodes if node.text and not node.is_furniture]
    core_runs = (run for run in runs if core.number < run.number < core.end)
    run_stats = sorted((densities[run.number], run.chars) for run in core_runs)
    cum_chars = list(accumulate(chars for _, chars in run_stats))
    median = next(
        (
            density
            for (density, _), chars in zip(run_stats, cum_chars)
            if 2 * chars >= cum_chars[-1]
        ),
        0,
    )
    min_density = min(max(threshold, BOX_THRESHOLD_RATIO * median), median)

    dense_runs = [run for run in runs if densities[run.number] >= min_density]
    exempt = _collect_with_ancestors(
        [
            core,
            *dense_runs,
            *(node for node in nodes if node.tag in _STRUCTURED_CONTENT_TAGS),
        ]
    )
    depths = {nodes[0]: 0}
    for node in nodes[1:]:
        depths[node] = depths[node.parent] + 1
    dense_signatures = {
        (depths[node], node.classes)
        for node in _collect_with_ancestors(dense_runs)
        if node.tag == "div"
    }
    divs = (node for node in nodes if node.tag == "div")
    candidates = (
        div for div in divs if (depths[div], div.classes) not in dense_signatures
    )
    return {
        div
        for div in candidates
        if div not in exempt and not _is_heading_only(div, nodes)
    }


def _collect_with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return the given nodes and all their ancestors."""
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _find_title_candidates(nodes: list[Node]) -> list[Node]:
    """Return every `h1` and, if all are links, the first non-link heading of the highest rank."""
    headings = [node for node in nodes if node.tag in HEADING_TAGS and node.chars]
    non_link_headings = sorted(
        (node for node in headings if not _is_mostly_links(node)),
        key=lambda node: node.tag,
    )
    return [
        node for node in headings if node.tag == "h1" or node in non_link_headings[:1]
    ]


def _find_comment_sections(nodes: list[Node]) -> Iterator[Node]:
    """Yield the blocks that look like comments.

    These start with a heading like "3 comments", or are nested articles that follow the enclosing
    article's own text.
    """
    nearest_article = {nodes[0]: None}
    articles_with_text = set()
    for node in nodes[1:]:
        parent_article = nearest_article[node.parent]
        nearest_article[node] = node if node.tag == "article" else parent_article
        if node.tag == "p" and parent_article and node.parent.tag != "header":
            articles_with_text.add(parent_article)
        elif node.tag == "article" and parent_article in articles_with_text:
            yield node
        elif (
            _is_comments_heading(node, nodes) and node.number == node.parent.number + 1
        ):
            yield node.parent


def _is_comments_heading(node: Node, nodes: list[Node]) -> bool:
    is_subheading = node.tag in HEADING_TAGS and node.tag != "h1" and node.chars > 0
    return is_subheading and bool(
        _COMMENTS_HEADING_PATTERN.fullmatch(nodes[node.number + 1].text)
    )


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Flag comment sections, unflag article wrappers (e.g. a form) and propagate to descendants."""
    comments = set(_find_comment_sections(nodes))
    titles = _find_title_candidates(nodes)
    main_ancestors = _collect_with_ancestors(
        node for node in nodes if node.tag == "main"
    )
    h1_ancestors = _collect_with_ancestors(
        title for title in titles if title.tag == "h1"
    )
    title_ancestors = _collect_with_ancestors(
        title for title in titles if not _is_comments_heading(title, nodes)
    )
    non_link_chars = nodes[0].chars - nodes[0].link_chars
    for node in nodes[1:]:
        text_ratio = (node.chars - node.link_chars) / max(non_link_chars, 1)
        is_wrapper = (
            node in main_ancestors
            or (node in h1_ancestors and (node.tag == "article" or text_ratio > 0.5))
            or (node in title_ancestors and text_ratio > WRAPPER_TEXT_RATIO)
        )
        is_flagged = node.is_furniture or node in comments
        node.is_furniture = node.parent.is_furniture or is_flagged and not is_wrapper
        node.weight = 1.0 if is_wrapper else node.weight


def _find_main_title(nodes: list[Node]) -> tuple[Node | None, Node | None]:
    """Return the page's main `h1` and its enclosing `article`, each None if absent.

    A teaser's title is a link or belongs to a shorter article, so it ranks below the real title.
    """
    content = [node for node in nodes if node.chars and not node.is_furniture]
    nearest_article = {None: None}
    weights = {None: 1.0}
    for node in content:
        nearest_article[node] = (
            node if node.tag == "article" else nearest_article[node.parent]
        )
        weights[node] = weights[node.parent] * node.weight
    title = max(
        (node for node in content if node.tag == "h1" and weights[node] > 0.5),
        key=lambda node: (
            not _is_mostly_links(node),
            nearest_article[node].chars if nearest_article[node] else 0,
        ),
        default=None,
    )
    return title, nearest_article[title]


def _find_core_node(
    nodes: list[Node],
    density_sums: list[float],
    title: Node | None,
    article: Node | None,
) -> Node:
    """Return the node with the highest density sum on the whole page.

    The title, `article` and `main` only boost scores; they do not restrict the search.
    """
    main_nodes = (
        node
        for node in nodes
        if node.tag == "main" and node.chars and not node.is_furniture
    )
    title_ancestors = (
        node for node in _iter_path_to_body(title) if node.chars > 3 * title.chars
    )
    bonuses = [(next(main_nodes, None), TAG_BONUS)]
    if not (article and _is_lead_only(article, nodes)):
        article_block = article or _infer_article_node(nodes, title)
        title_block = (
            next(title_ancestors, None)
            if article or not article_block
            else article_block
        )
        bonuses += [(title_block, TITLE_BONUS), (article_block, TAG_BONUS)]
    scores = list(density_sums)
    for block, bonus in bonuses:
        for index in range(block.number, block.end) if block else ():
            scores[index] *= bonus
    return max(nodes, key=lambda node: scores[node.number])


def _infer_article_node(nodes: list[Node], title: Node | None) -> Node | None:
    """Return the block that directly contains the title and all paragraphs, if any.

    Without a title, fall back to the first `article` with a heading, unless it is only a lead.
    """
    content = [node for node in nodes if node.chars and not node.is_furniture]
    if not title:
        heading_ancestors = _collect_with_ancestors(
            node
            for node in content
            if node.tag in HEADING_TAGS and not _is_mostly_links(node)
        )
        articles = (
            node
            for node in content
            if node.tag == "article" and node in heading_ancestors
        )
        return next(
            (node for node in islice(articles, 1) if not _is_lead_only(node, nodes)),
            None,
        )
    paragraph_parents = {node.parent for node in content if node.tag == "p"}
    return title.parent if paragraph_parents == {title.parent} else None


def _is_lead_only(article: Node, nodes: list[Node]) -> bool:
    """Return whether the article has at most one paragraph, besides headings, bylines and so on."""
    runs = (node for node in nodes[article.number : article.end] if node.text)
    run_lengths = [
        run.chars
        for run in runs
        if not run.is_furniture and run.parent.tag not in HEADING_TAGS
    ]
    return 3 * max(run_lengths, default=0) >= 2 * sum(run_lengths)


def _is_teaser(article: Node, title: Node, roots: set[Node], nodes: list[Node]) -> bool:
    """Return whether a lead-only article is a teaser for a different story.

    It is if its title is a link, or if the main content precedes it or has a heading of its own.
    """
    start = min(root.number for root in roots - {title} or roots)
    first_run = next(
        (node for node in nodes[start:] if node.text and not node.is_furniture), title
    )
    has_sibling_root = any(
        root.parent is article.parent and root.tag != "article" for root in roots
    )
    has_separate_heading = first_run.parent.tag in HEADING_TAGS and not has_sibling_root
    is_unrelated = (
        _is_mostly_links(title) or start < article.number or has_separate_heading
    )
    return is_unrelated and _is_lead_only(article, nodes)


def _find_continuation_siblings(
    article: Node,
    nodes: list[Node],
    density_sums: list[float],
    densities: list[float],
    threshold: float,
) -> Iterator[Node]:
    """Yield later siblings that outscore the article, or are dense and follow a lead-only one."""
    is_lead = _is_lead_only(article, nodes)
    article_idx = article.number
    container = next(
        (node for node in _iter_path_to_body(article) if node.chars > article.chars),
        None,
    )
    for node in nodes[article.end :]:
        if (
            node.parent is container
            and node.tag != "article"
            and not _is_mostly_links(node)
        ):
            outscores = (
                density_sums[node.number] > density_sums[article_idx]
                and densities[node.number] > densities[article_idx]
            )
            if outscores or is_lead and densities[node.number] >= threshold:
                yield node


def _find_enclosing_text_block(path: list[Node], nodes: list[Node]) -> Node:
    """Return the container block for the core's text.

    A list, quotation or table may outscore the surrounding paragraphs, but is only part of the text.
    """
    block = next(node for node in path if node.tag not in TEXT_BLOCK_TAGS)
    container = next(
        node
        for node in _iter_path_to_body(block)
        if node.tag not in _TABLE_STRUCTURE_TAGS
    )
    has_paragraph = any(node.tag == "p" and node.parent is container for node in nodes)
    return container if container.parent and has_paragraph else block


def _collect_article_subtrees(
    core: Node, nodes: list[Node], is_dense: list[bool]
) -> set[Node]:
    """Return the roots of the subtrees that make up the article around its core."""
    path = list(_iter_path_to_body(core))
    if articles := [node for node in path if node.tag == "article"]:
        h1_ancestors = _collect_with_ancestors(
            node for node in nodes if node.tag == "h1"
        )
        return {next((node for node in articles if node in h1_ancestors), articles[0])}
    container = _find_enclosing_text_block(path, nodes)
    # An article may be split into sections, or into same-class blocks separated by ads.
    section_signatures = {
        (node.parent, node.tag, node.classes)
        for node in path[path.index(container) :][:2]
        if node.classes or node.tag == "section"
    }
    path_nodes, roots = set(path), {container}
    for node in nodes:
        is_sibling = node.parent is container.parent
        is_lead = is_sibling and node.tag == "p" and node.parent.number > 0
        if (
            is_lead
            or (node.parent, node.tag, node.classes) in section_signatures
            and node not in path_nodes
        ):
            if is_dense[node.number]:
                roots.add(node)
        elif is_sibling and node.tag in HEADING_TAGS and node.end == container.number:
            roots.add(node)
    titles = [
        node
        for node in nodes[: container.end]
        if node.tag == "h1" and not node.link_chars
    ]
    return roots.union(titles[-1:])
