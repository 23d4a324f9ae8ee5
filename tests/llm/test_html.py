"""All pages in this file are synthetic, and some are deliberately malformed."""

import html
import math
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from payrank.llm.html import extraction
from payrank.llm.html.dom import parse_page
from payrank.llm.html.extraction import (
    composite_density,
    extract_main_text,
    main_text,
    analyse_text_density,
)
from payrank.llm.queries import page_texts
from payrank.llm.tables import PAGES
from payrank.operators.small_tables import create_literal_table
from tests.llm.support import sort_rows, random_text, collect_tuples

BLOCKS = ["A title", random_text(1, 60), "Yes.", random_text(2, 90), random_text(3, 70)]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
LESSER_TITLE = f"<h2>{BLOCKS[0]}</h2>"
FIRST, SECOND = (
    f"<p>{first}</p><p>{second}</p>" for first, second in (BLOCKS[1:3], BLOCKS[3:])
)
ARTICLE_HTML = TITLE + FIRST + SECOND
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(8)) + "</ul>"
)
NOTE = random_text(4, 25)
RANT = f"<p>{random_text(5, 400)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>
        <header>{TITLE}</header>{FIRST}<aside>{NOTE}</aside>{SECOND}<footer>{NOTE}</footer>
        </article><section id=comments><article>{RANT}</article></section></main>""",
    "named blocks": f"""<div class="cookieNotice">{NOTE}</div><div class="page has-sidebar">
        <div class=post>{ARTICLE_HTML}<form><p>{NOTE}<input></form></div><div id=sidebar>{NOTE}</div>""",
    "nameless blocks": f"""<div>{NAV_LINKS_HTML}</div><div><p>{NOTE}</p></div><div><div>{ARTICLE_HTML}</div>
        <div>{NAV_LINKS_HTML}<p>{NOTE}</p></div></div><div>{NOTE} <a href=/>Home</a></div>""",
    "nameless comments": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<div><div><a href=/u>Someone</a></div><p>{NOTE} {NOTE}</p></div>" * 30,
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NOTE}<tr><td>{NOTE}</table>",
    "cut by an advert": f"""{NAV_LINKS_HTML}<div>{TITLE}<div class=x>{FIRST}</div><div class=y>{NOTE}</div>
        <div class=x>{SECOND}</div></div>{NAV_LINKS_HTML}""",
    "links inside": f"<div>{TITLE}{FIRST}{NAV_LINKS_HTML}{SECOND}</div>",
    "one big form": f"<form>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div></form>",
    "line breaks": f"{NAV_LINKS_HTML}<div>{TITLE}{'<br> <br>'.join(BLOCKS[1:])}</div>",
    "heavy list": f"{NAV_LINKS_HTML}<div>{TITLE}{FIRST}<ul><li>{BLOCKS[3]}<li>{BLOCKS[4]}</ul></div>",
    "unseen": f"""<title>{NOTE}</title><div>{ARTICLE_HTML}<script>a = "</p>{NOTE}"</script><!-- {NOTE} -->
        <div style="display: none">{RANT}</div><p hidden>{NOTE}<p><span class=ad>{NOTE}</span>""",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{RANT}</article><article>{RANT}",
    "nested body": f"<article>{TITLE}<article>{FIRST}{SECOND}</article></article>",
    "headed comments": f"<div>{ARTICLE_HTML}<div><h3>2 Comments</h3><div>{RANT}</div><div>{RANT}</div>",
    "teasers first": f"""<article><h1><a href=/>Another</a></h1>{RANT}</article>
        <article><h1>A third</h1><p>{NOTE}</p></article><article>{ARTICLE_HTML}</article>""",
    "body beside the lead": f"""{NAV_LINKS_HTML}<article>{TITLE}<p>{BLOCKS[1]}</p></article>
        <div><p>{BLOCKS[2]}</p>{SECOND}</div>{NAV_LINKS_HTML}""",
    "body outside main": f"<main><article>{TITLE}{FIRST}</article></main><div>{SECOND}</div>",
    "only a teaser has an h1": f"""<div><article><h1>Another</h1><p>{NOTE}</p></article></div>
        <div>{LESSER_TITLE}{FIRST}{SECOND}</div>""",
    "only a later teaser has an h1": f"""<article>{LESSER_TITLE}{FIRST}{SECOND}</article>
        <article><h1><a href=/>Another</a></h1><p>{NOTE}</p></article>""",
    "lesser title": f"{NAV_LINKS_HTML}<div>{LESSER_TITLE}<div>{FIRST}{SECOND}</div></div><div>{NOTE}</div>",
    "lesser title in a form": f"<form>{NAV_LINKS_HTML}<div>{LESSER_TITLE}{FIRST}{SECOND}</div></form>",
    "topics as classes": f"""<div class="page with-sidebar"><article class="tag-cookies">
        {LESSER_TITLE}{FIRST}{SECOND}</article><div class=sidebar>{RANT}</div></div>{RANT}""",
    "roles and compounds": f"""<article>{ARTICLE_HTML}<div aria-hidden=true>{NOTE}</div>
        <div role=alert>{NOTE}</div><div class=adslot>{NOTE}</div><ol class=commentlist>{RANT}""",
    "behind a dialog": f"<div aria-hidden=true>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div></div><dialog>{NOTE}",
    "heavy table": f"{NAV_LINKS_HTML}<div>{TITLE}{FIRST}<table><tr><td>{BLOCKS[3]}<td>{BLOCKS[4]}</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"<html><body>{LAYOUTS[layout]}") == "\n\n".join(BLOCKS)


ARTICLES = {
    "ad-free body": f'{TITLE}<div class="content ad-free">{FIRST}{SECOND}</div>',
    "shareable body": f'{TITLE}<div class="article-body js-share-selection">{FIRST}{SECOND}</div>',
    "related work": f"{TITLE}{FIRST}<section id=related-work>{SECOND}</section>",
    "share price": ARTICLE_HTML.replace("Yes.", "Y<span class=share-price>es</span>."),
    "heading that links to itself": ARTICLE_HTML.replace(
        "<p>Yes.</p>", "<h2><a href=#y>Yes.</a></h2>"
    ),
    "paragraph that is a link": ARTICLE_HTML.replace("Yes.", "<a href=/y>Yes</a>."),
    "wrapped paragraphs": ARTICLE_HTML.replace("<p>", "<div class=x><p>").replace(
        "</p>", "</p></div>"
    ),
    "wrapped code": ARTICLE_HTML.replace(
        "<p>Yes.</p>", "<div class=code><pre>Yes.</pre></div>"
    ),
    "boxes with foreign names": f"""{TITLE}{FIRST}<div class=werbung>{random_text(7, 15)}</div>{SECOND}
        <div class=kommentare><h3>Kommentare</h3>{f"<div><p>{random_text(8, 20)}</p></div>" * 4}</div>""",
}


@pytest.mark.parametrize("article", ARTICLES)
@pytest.mark.parametrize(
    "menu", ["", f"<nav>{NAV_LINKS_HTML}</nav>"], ids=["bare", "with a menu"]
)
def test_density_overrides_class_and_id_hints_inside_article(article, menu):
    assert main_text(f"{menu}<article>{ARTICLES[article]}</article>") == "\n\n".join(
        BLOCKS
    )


@pytest.mark.parametrize("classes", ["entry-content comments-open", "sidebar"])
def test_keeps_sole_text_container_regardless_of_class(classes):
    assert main_text(f'<div class="{classes}">{FIRST}{SECOND}</div>') == "\n\n".join(
        BLOCKS[1:]
    )


def test_removing_unlabelled_boilerplate_requires_density(monkeypatch):
    monkeypatch.setattr(extraction, "composite_density", lambda node, body: 1.0)
    for page in (
        LAYOUTS["nameless comments"],
        f"<article>{ARTICLES['boxes with foreign names']}",
    ):
        assert main_text(page) != "\n\n".join(BLOCKS)


# A tree is either a list of subtrees or a paragraph, given as (plain chars, link chars).
PARAGRAPH_SPECS = st.tuples(st.integers(1, 400), st.sampled_from([0, 0, 5, 90]))
DOM_TREES = st.recursive(
    PARAGRAPH_SPECS, lambda trees: st.lists(trees, min_size=1, max_size=4)
)


@given(st.lists(DOM_TREES, min_size=1, max_size=4))
def test_densities_sums_and_threshold_match_recursive_reference(page):
    def render_html(tree):
        if isinstance(tree, list):
            return f"<div>{''.join(map(render_html, tree))}</div>"
        return (
            f"<p>{'x' * tree[0]}"
            + f"<a href=/>{'y' * tree[1]}</a>" * bool(tree[1])
            + "</p>"
        )

    def count_subtree(tree):
        """Count the characters, link characters, tags and links below a node."""
        if isinstance(tree, tuple):
            return sum(tree), tree[1], bool(tree[1]), bool(tree[1])
        chars, link_chars, tags, links = map(sum, zip(*map(count_subtree, tree)))
        return chars, link_chars, tags + len(tree), links

    def compute_density(tree):
        (chars, link_chars, tags, links), (page_chars, page_link_chars, *_) = (
            count_subtree(tree),
            count_subtree(page),
        )
        expected_link_chars = max(page_link_chars / page_chars, 0.05) * chars
        base = math.log(
            chars / (chars - link_chars) * link_chars + expected_link_chars + math.e
        )
        inverse_link_ratio = chars / (link_chars or 1) * (tags or 1) / (links or 1)
        return chars / (tags or 1) * math.log(inverse_link_ratio, base)

    def visit(tree, ancestor_min):
        """Return (density, density sum, minimum density up to the body) per node, in preorder."""
        density = compute_density(tree)
        path_min = min(ancestor_min, compute_density(tree))
        if isinstance(tree, tuple):
            return [(density, density, path_min), (density, 0, path_min)]
        descendants = [node for child in tree for node in visit(child, path_min)]
        return [(density, sum(map(compute_density, tree)), path_min), *descendants]

    densities, sums, thresholds = zip(*visit(page, math.inf))

    analysis = analyse_text_density(parse_page("".join(map(render_html, page))))

    assert analysis.densities == pytest.approx(
        densities
    ) and analysis.sums == pytest.approx(sums)
    assert sums[analysis.core.number] == pytest.approx(max(sums))
    assert analysis.threshold == pytest.approx(thresholds[analysis.core.number])


def test_density_sum_tie_selects_first_subtree():
    first, second = (f"<div>{f'<p>{letter * 300}</p>' * 3}</div>" for letter in "xy")
    assert set(main_text(f"{first}{NAV_LINKS_HTML}{second}")) == {"x", "\n"}


def test_sample_pages_give_same_text_without_semantic_tags_or_classes(dataset):
    pages = pq.read_table(PAGES.path(dataset("sf0.1").path))["html"].to_pylist()
    for page in pages:
        plain_page = re.sub(
            r"(</?)(article|aside|footer|header|main|nav)\b", r"\1div", page
        )
        assert main_text(re.sub(r' (class|id)="[^"]*"', "", plain_page)) == main_text(
            page
        )


def test_decodes_character_references_and_strips_inline_markup():
    page = "<div><p> a&amp;b\n\t<b>bo</b>ld &#128512;<br><a href=x>a link</a> &lt;p&gt;<p><i>open"
    assert main_text(page) == "a&b bold 😀 a link <p>\n\nopen"


def test_heading_ids_and_syntax_classes_are_not_boilerplate_hints():
    page = "<article><h2 id=related-work>Related work</h2><pre>x <span class=comment># one</span>"
    assert main_text(page) == "Related work\n\nx # one"


def test_long_comment_section_with_heading_is_not_treated_as_page_wrapper():
    page = f"<div><p>{NOTE}</p></div><div id=comments><h2>Comments</h2>{RANT * 9}</div>"
    assert main_text(page) == NOTE


def test_links_lower_the_density():
    body, plain, _, linked, _ = parse_page(
        f"<p>{NOTE} more</p><p><a href=x>{NOTE}</a> more</p>"
    )
    assert composite_density(plain, body) > 20 * composite_density(linked, body) > 0


def test_handles_deep_nesting_and_oversized_character_references():
    assert main_text("<div><b>" * 20_000 + "deep &#" + "9" * 5_000) == "deep �"


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<a b='", "<a b= ", "</", "<?", "<script>"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert main_text(f"<p>{NOTE}</p>" + opening * 200_000) == NOTE
    assert time.process_time() - start_time < 10


def test_angle_brackets_in_attributes_scripts_and_text_are_not_parsed_as_tags():
    page = """<!DOCTYPE html><script src="a.js"/><P title="a > b" alt='<p>'>1 < 2 <3<!--> and
        <SCRIPT>"<p>x</p>"</SCRIPT ><![if old]>so<?pi?> <a href=/>on</a></P>"""
    assert main_text(page) == "1 < 2 <3 and so on"


HTML_FRAGMENTS = "<p>|</p>|<div>|</div>|<a href=x>|</a>|<b>|</b>|<li>|<td>|<tr>|<nav>|<h1>|<p hidden>|<br>"
HTML_FRAGMENTS += "|<h2>|</h2>|Comments|<code>|</code>|<table>|<form>"
HTML_FRAGMENTS += (
    "|<article>|<main>|<button>|</button>|<script>|<!--|<![|</body>|<|&|text| "
)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split("|")), max_size=40))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_edge_case_pages(spark):
    long_text = random_text(6, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", NAV_LINKS_HTML),
        (None, "u", long_text),
        *[(4, "u", "é")] * 2,
    ]
    pages_df = create_literal_table(spark, rows, PAGES.ddl).selectExpr(
        "*", "1 AS text", "2 AS n_chars"
    )

    result = extract_main_text(pages_df, keep=["page_id", "text"])

    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (None, long_text, len(long_text)),
        *[(4, "é", 1)] * 2,
    ]
    assert collect_tuples(result) == sort_rows(expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_job_extracts_article_from_every_page(spark, dataset):
    data_dir, expected = dataset("sf0.1").path, []
    for page_id, url, page in collect_tuples(PAGES.read(spark, data_dir)):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(page_texts(spark, data_dir)) == sort_rows(expected)
