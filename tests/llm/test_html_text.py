"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import math
import re
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromargin.llm import html_text
from aeromargin.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
)
from tests.llm.corpus import generate_text, table

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
ASIDE = generate_text(3, 12)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = "\n\n".join(["Title", FIRST, "Yes.", SECOND, "End."])
HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <tr> </div> <div> <article> <main> <nav> <a\thref> <br> <h1> <b "
    "<![ <![if]> <![CDATA[ ]]> <!-- <? <!x <script> </ & &# &#x word . <p/> <header>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>"
        f"<aside>{FIRST}</aside><footer>{SECOND}</footer>",
        f"<div><ul>{LINKS}</ul></div><div><p>{ASIDE}</p></div><div>{BODY}</div>"
        f"<div><p><b>Ann</b> <i>wrote</i></p><p>{ASIDE}</p></div><div>Imprint</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>{ASIDE}</table>",
        f'<body class="has-sidebar"><div id="cookieBar">{FIRST}</div><main>{BODY}'
        f'<section id="comments"><article>{FIRST * 3}</article></section></main>',
        f"<form><div>{ASIDE}</div><article>{BODY}<form>Your name <input></form></article></form>",
        f"<article><header><h1>Title</h1><p>By Ann</p></header><p>{FIRST}<div class='ad-2'>{ASIDE}"
        f"</div><p>Yes.<span class=share>Share</span><p hidden>{ASIDE}<p>{SECOND}"
        f"<p>End.<ul>{LINKS}",
        f"<ul>{LINKS}</ul><h1>Title</h1><div><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div>"
        f"<div>End.</div></div><p>{ASIDE}</p>",
        f"<div>Title<br><br>{FIRST}<br/>\n<br/>Yes.<hr>{SECOND}<br><br>End.</div>"
        "<div>Imprint</div>",
        f'<div class="layout-sidebar-left"><div>{BODY}</div><div class="sidebar">{FIRST}</div>',
        f'<form><div>{ASIDE}</div><div id="content">{BODY}</div><p>{ASIDE}</p></form>',
        f'<article class="post comments-open">{BODY}</article><div class="comments">{FIRST}</div>',
        f"<article>{BODY}</article><section><h2>3 Comments</h2><article>{FIRST * 3}</article>",
        f"<article>{BODY}<div><h3><b>Related</b> posts</h3><p>{FIRST}</p></div></article>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE


def paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


FIVE = [generate_text(seed, 45) for seed in range(10, 15)]
INTRO = generate_text(15, 14)
OUTRO = generate_text(16, 20)
STORY = f"<h1>Title</h1>{paragraphs(*FIVE)}"
TOLD = ["Title", *FIVE]
COMMENTS_HTML = "".join(
    f"<li><b>Ann</b> <a href=/u>wrote</a><p>{generate_text(seed, 9)}</p>"
    for seed in range(3)
)
PAGE_LINKS = [f"<a href=/{n}>Page {n}</a>" for n in range(4)]

# Pages with misleading or missing class names, IDs and landmarks, and their expected text blocks.
MISLEADING_MARKUP_CASES = [
    (
        f'<div class="container sidebar-right"><article>{STORY}</article></div><p>{ASIDE}',
        TOLD,
    ),
    (
        f'<div class="page header-fixed"><div>{STORY}</div></div><ul>{LINKS}</ul><p>{ASIDE}',
        TOLD,
    ),
    (
        f"<div id=content>{STORY}</div><article><h2>Next</h2><p>{ASIDE}</p></article>",
        TOLD,
    ),
    (
        f"<ul>{LINKS}</ul><div><h1>Title</h1><p>{INTRO}</p></div><div>{paragraphs(*FIVE)}</div>"
        f"<div><p>{OUTRO}</p></div><ul>{LINKS}</ul><div>Imprint</div>",
        ["Title", INTRO, *FIVE, OUTRO],
    ),
    (
        f'<article>{STORY}<section id="side-effects"><h2>Side effects</h2><p>Few.</p></section>'
        f'<section id="social-impact"><p>{OUTRO}</p></section></article>',
        [*TOLD, "Side effects", "Few.", OUTRO],
    ),
    (
        f"<article><header><h1>Title</h1><p>By Ann</p><p>{INTRO}</p></header>{paragraphs(*FIVE)}"
        '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
        f"<table><tr><td>{PAGE_LINKS[0]}<td>12</table></article>",
        ["Title", INTRO, *FIVE, "x = 1 # one", "Page 0", "12"],
    ),
    (
        f'<main>{STORY}<div id="disqus_thread"><ol>{COMMENTS_HTML}</ol></div></main>',
        TOLD,
    ),
    (
        f'<main>{STORY}<div><ol class="commentlist">{COMMENTS_HTML}</ol></div></main>',
        TOLD,
    ),
    (f"<main>{paragraphs(*PAGE_LINKS)}{STORY}{paragraphs(*PAGE_LINKS)}</main>", TOLD),
    (
        f"<article>{''.join(f'<div class=box><p>{text}</div>' for text in [*FIVE, 'So.', 'End.'])}"
        f"</article><div class=box><p>{ASIDE}</div>",
        [*FIVE, "So.", "End."],
    ),
    (
        f"<div>{paragraphs(FIRST, PAGE_LINKS[0], SECOND)}</div>",
        [FIRST, "Page 0", SECOND],
    ),
]


@pytest.mark.parametrize(
    ("page", "blocks"), MISLEADING_MARKUP_CASES, ids=range(len(MISLEADING_MARKUP_CASES))
)
def test_text_density_handles_misleading_or_missing_class_and_id_hints(page, blocks):
    assert extract_page_text(page).split("\n\n") == blocks
    assert (
        extract_page_text(re.sub(r' (class|id)=("[^"]*"|\w+)', "", page)).split("\n\n")
        == blocks
    )


def test_class_hint_excludes_comments_as_dense_as_the_article():
    comments = f'<ol class="commentlist"><li>{FIRST}<li>{SECOND}</ol>'
    assert (
        extract_page_text(f"<article>{STORY}{comments}</article>").split("\n\n") == TOLD
    )


@pytest.mark.parametrize(
    ("step", "without"),
    [
        (
            "tag_ratios",
            lambda lines: np.array([float(line.own_chars > 0) for line in lines]),
        ),
        ("gaussian_smooth", lambda values, sigma: values),
        ("cluster_threshold", lambda values: 1e-9),
    ],
)
def test_disabling_any_step_degrades_extraction(monkeypatch, step, without):
    monkeypatch.setattr(html_text, step, without)
    assert (
        sum(
            extract_page_text(page).split("\n\n") != blocks
            for page, blocks in MISLEADING_MARKUP_CASES
        )
        >= 2
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 600), st.integers(0, 20)), min_size=1, max_size=12
    )
)
def test_content_span_matches_reference_dense_lines_without_hints(line_specs):
    """Each line has its own container, so expanding the selection adds no lines."""
    ratios = [min(chars / (2 * tag_pairs + 4), 100) for chars, tag_pairs in line_specs]
    kernel = {offset: math.exp(-offset * offset / 2) for offset in range(-3, 4)}
    smoothed = [
        sum(kernel.get(j - i, 0) * ratio for j, ratio in enumerate(ratios))
        / sum(kernel.values())
        for i in range(len(ratios))
    ]

    def squared_error(threshold: float) -> float:
        centroid = statistics.mean(value for value in smoothed if value >= threshold)
        return sum((value - centroid * (value >= threshold)) ** 2 for value in smoothed)

    threshold = min(smoothed, key=squared_error) - 1e-9
    dense_lines = [
        i for i in range(len(line_specs)) if max(smoothed[i], ratios[i]) >= threshold
    ]
    page = "".join(
        f"<div><p>{'<i></i>' * tag_pairs}{'x' * chars}</p></div>"
        for chars, tag_pairs in line_specs
    )
    expected = [
        "x" * chars for chars, _ in line_specs[dense_lines[0] : dense_lines[-1] + 1]
    ]
    assert extract_page_text(f"<body>{page}").split("\n\n") == expected


def test_mid_article_heading_does_not_truncate_content():
    page = f"<div><p>{FIRST}</p><h2>Comments</h2><p>{SECOND}</p></div>"
    assert extract_page_text(page) == f"{FIRST}\n\nComments\n\n{SECOND}"


def test_selects_content_by_tag_ratio_not_length_without_hints():
    spans = "".join(
        f"<span><i>{word}</i></span> " for word in generate_text(4, 6).split()
    )
    assert (
        extract_page_text(f"<div>{f'<p>{spans}</p>' * 40}</div><div>{BODY}</div>")
        == ARTICLE
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<title>x</title><script>a='</p>'</script><p> a&amp;lt;\n\tb<b>c</b><br>&#233;<!--d--> "
    assert extract_page_text(page) == "a&lt; bc é"


@given(st.lists(st.floats(0, 100), min_size=1, max_size=12))
def test_threshold_minimizes_squared_error_with_one_centroid_at_zero(numbers):
    values = np.array(numbers)

    def squared_error(threshold: float) -> float:
        upper = values[values >= threshold]
        return (values[values < threshold] ** 2).sum() + (
            (upper - upper.mean()) ** 2
        ).sum()

    assert (
        squared_error(cluster_threshold(values))
        <= min(map(squared_error, numbers)) + 1e-6
    )


def test_smoothing_has_gaussian_impulse_response():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), 1.0)
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split(" "))))
def test_handles_malformed_markup(fragments):
    blocks = extract_page_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<!-- ", "</", "<?x ", "<![CDATA[", '<a b="']
)
def test_excludes_unterminated_markup(unfinished):
    assert extract_page_text(f"<p>{FIRST}{unfinished * 50_000}") == FIRST


def test_handles_empty_large_and_deeply_nested_pages(spark):
    nested_page, long_entity_page = (
        "<div>" * 20_000 + FIRST,
        f"<p>{FIRST}&#{'9' * 5000};",
    )
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "bare",
        nested_page,
        long_entity_page,
        f"<p>{FIRST}" * 3000,
    ]
    actual = extract_main_text(table(spark, "html string", zip(pages))).collect()
    expected = [
        "",
        "",
        "",
        "bare",
        FIRST,
        f"{FIRST}\ufffd",
        "\n\n".join([FIRST] * 3000),
    ]
    assert [row.text for row in actual] == expected
