"""Tests for main-text extraction on synthetic sites, and the suffix array against a naive sort."""

import re
from collections import defaultdict
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.html_blocks import parse_blocks
from cohortlens.llm.html_extraction import RepetitionThreshold, extract_main_text
from cohortlens.llm.suffix_array import find_shared_substrings, build_suffix_array
from cohortlens.plans.literals import create_literal_df
from cohortlens.sources.tables import load
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import generate_text, with_conflicting_columns

HTML_FRAGMENTS = "< > </ <! <![ --> & &# <p> </p> <li> <td> <h1> <br> <svg> <article> </a> a = \" ' x".split()


def assert_extracted_blocks(spark, cases, **options):
    """Check the extracted text for each `(url, html, expected_blocks)` tuple in `cases`."""
    rows = [(n or None, url, html) for n, (url, html, _) in enumerate(cases)]
    pages_df = create_literal_df(
        spark, rows + rows[-1:], "page_id long, url string, html string"
    )
    expected = [
        (n or None, url, "\n\n".join(blocks))
        for n, (url, _, blocks) in enumerate(cases)
    ]
    result_df = extract_main_text(with_conflicting_columns(pages_df), **options)
    assert_same_rows(result_df, expected + expected[-1:])


def generate_article_blocks(seed):
    return [
        generate_text(6, seed),
        generate_text(60, seed + 1000),
        generate_text(2, seed + 2000),
        generate_text(40, seed + 3000),
    ]


def to_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), max_size=6), st.integers(1, 4)
)
def test_suffix_array_and_shared_substrings_match_brute_force(pages, length):
    tokens = list(chain.from_iterable(pages))
    token_array = np.array(tokens, np.uint64)
    offsets = np.cumsum([0, *map(len, pages)])
    assert build_suffix_array(token_array).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    page_ids_by_substring = defaultdict(set)
    for page_id, page in enumerate(pages):
        for start in range(len(page) - length + 1):
            page_ids_by_substring[tuple(page[start : start + length])].add(page_id)
    actual = zip(*find_shared_substrings(token_array, offsets, length), strict=True)
    assert [
        (tuple(tokens[start : start + length]), count) for start, count in actual
    ] == sorted(
        (substring, len(page_ids))
        for substring, page_ids in page_ids_by_substring.items()
        if len(page_ids) > 1
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_blocks("".join(fragments))
    )


@pytest.mark.parametrize("shard_bytes", [4 << 20, 20_000])
def test_removes_repeated_boilerplate_without_markup_hints(spark, shard_bytes):
    header = generate_text(30, 1)
    inline_banner = generate_text(12, 2)
    footer = generate_text(200, 3)
    cases = []
    for n in range(10, 70):
        blocks = generate_article_blocks(n)
        html = to_html_paragraphs(
            [header, "Home", *blocks[:2], inline_banner, *blocks[2:], f"{footer} {n}"]
        )
        cases.append((f"https://user@Plain.example:80/{n}", html, blocks))
    other_host_blocks = [header, *generate_article_blocks(5)]
    cases += [
        (url, to_html_paragraphs(other_host_blocks), other_host_blocks)
        for url in ("//other.example", None, "?")
    ]
    assert_extracted_blocks(spark, cases, shard_bytes=shard_bytes)


@pytest.mark.parametrize("shard_bytes", [4 << 20, 30_000])
def test_repetition_threshold_is_exact_regardless_of_sharding(spark, shard_bytes):
    banner = generate_text(40, 7001)
    quote = generate_text(40, 7002)
    cases = []
    for n in range(200):
        div_text = banner * (n < 10) + quote * (n >= 191)
        html = f"{to_html_paragraphs(generate_article_blocks(n))}<div>{div_text}</div>"
        cases.append(
            (
                f"http://big.example/{n}",
                html,
                generate_article_blocks(n) + [quote] * (n >= 191),
            )
        )
    # Duplicate pages count towards neither the quote's 9 pages nor the host's 200.
    cases += cases[-9:] * 12
    assert_extracted_blocks(
        spark,
        cases,
        boilerplate=RepetitionThreshold(2, 10 / 200),
        shard_bytes=shard_bytes,
    )


@pytest.mark.parametrize("shard_bytes", [4 << 20, 30_000])
def test_duplicate_pages_do_not_mask_boilerplate_regardless_of_sharding(
    spark, shard_bytes
):
    # Of 210 distinct pages, the banner's five reach the 2% threshold and the quote's four do not.
    banner = generate_text(40, 7001)
    quote = generate_text(40, 7002)
    cases = []
    for n in range(210):
        html = f"{to_html_paragraphs(generate_article_blocks(n))}<div>{banner * (n < 5)}{quote * (n >= 206)}</div>"
        cases.append(
            (
                f"http://copies.example/{n}",
                html,
                generate_article_blocks(n) + [quote] * (n >= 206),
            )
        )
    assert_extracted_blocks(spark, cases + cases[-10:] * 100, shard_bytes=shard_bytes)


@pytest.mark.parametrize("shard_bytes", [4 << 20, 10_000])
def test_detects_boilerplate_on_shard_sized_pages(spark, shard_bytes):
    cases = []
    for n in range(20):
        blocks = [*generate_article_blocks(n), generate_text(2000, n + 4000)]
        html = (
            f"{to_html_paragraphs(blocks)}<div>{generate_text(40, 7000 + n // 2)}</div>"
        )
        cases.append((f"http://large.example/{n}", html, blocks))
    assert_extracted_blocks(spark, cases, shard_bytes=shard_bytes)


def test_repeated_substrings_do_not_cross_page_boundaries(spark):
    suffix = generate_text(4, 7001)
    prefix = generate_text(3, 7002)
    cases = []
    for n in range(2):
        cases.append(
            (
                "//a.example",
                f"{to_html_paragraphs(generate_article_blocks(n))}<div>{suffix}<p>{prefix}",
                generate_article_blocks(n),
            )
        )
    for n in range(2, 8):
        lead_paragraph = f"{prefix} {generate_text(40, n)}"
        cases.append(
            (
                "//a.example",
                f"<p>{lead_paragraph}</p><div>{suffix}",
                [lead_paragraph, suffix],
            )
        )
    assert_extracted_blocks(spark, cases)


def test_handles_host_with_more_shards_than_pages(spark):
    urls = "//a.example", None
    cases = [
        (
            url,
            to_html_paragraphs(generate_article_blocks(n)),
            generate_article_blocks(n),
        )
        for n in range(3)
        for url in urls
    ]
    assert_extracted_blocks(spark, [*cases, ("//a.example", None, [])], shard_bytes=100)


def test_removes_comments_and_rotating_ads_but_keeps_shared_quotes(spark):
    cases = []
    for n in range(30):
        title, *body = generate_article_blocks(n)
        body += [generate_text(15, 900)] * (n % 10 == 0)
        html = (
            f"<div class=a><a href=/>{generate_text(1, n + 50)}</a> <a href=/x>{generate_text(2, n + 90)}</a></div>"
            f"<div class=b><h1>{title}</h1><div class=c>{generate_text(14, 800 + n % 5)}</div>"
            f"{to_html_paragraphs(body)}</div><div class=d>{to_html_paragraphs([generate_text(25, n + 400)])}</div>"
        )
        cases.append((f"http://site.example/{n}", html, [title, *body]))
    assert_extracted_blocks(spark, cases)


def test_removes_article_boilerplate_but_keeps_text_of_duplicate_pages(spark):
    def render_page(blocks, n):
        return f"<nav>{generate_text(3, n)}</nav><article>{to_html_paragraphs(blocks)}</article><div>{n}</div>"

    notice = generate_text(20, 7)
    cases = [
        (
            "http://a.example/",
            render_page([*generate_article_blocks(n), notice], n),
            generate_article_blocks(n),
        )
        for n in range(8)
    ]
    cases += [
        (
            "http://b.example/",
            render_page(generate_article_blocks(1), n),
            generate_article_blocks(1),
        )
        for n in range(8)
    ]
    cases += [
        (
            "http://c.example/",
            to_html_paragraphs(generate_article_blocks(2)),
            generate_article_blocks(2),
        )
    ] * 8
    assert_extracted_blocks(spark, cases)


def test_extracts_single_page_hosts_using_markup_only(spark):
    long_text = generate_text(50_000, 1)
    expected_blocks_by_html = {
        None: [],
        "": [],
        "<script>var a = '<p>no</p>'</script><style>p {}</style><!-- no --><nav>Menu</nav>": [],
        "no markup &lt;at&gt; all": ["no markup <at> all"],
        "<p> A\n\t<b>bo</b>ld&nbsp;&amp;&#x1F600;<br>line <p>next<br> <br>last": [
            "A bold &\U0001f600 line",
            "next",
            "last",
        ],
        "<title>T</title><header><h1>Site</h1></header><p>Story</p><footer>F": [
            "Story"
        ],
        "<div id=cookieNotice>C</div><p hidden>H</p><form>F</form><p>Story<aside>A": [
            "Story"
        ],
        "<form><div class='has-sidebar'><h1>Title</h1><p>Story</div></form>": [
            "Title",
            "Story",
        ],
        "<p>Lead<article><header><h1>Title</h1></header><ul><li>One<li>Two</ul>"
        "<ul><li><a href=a>Older</a><li><a href=b>Newer</a></ul><article>Reply</article>"
        "<div class=comments><p>Comment</div></article><article>Teaser</article>": [
            "Title",
            "One",
            "Two",
        ],
        "<div id=sidebar-left><nav><a href=/>Home</a></nav><p>Story</div>": ["Story"],
        "<div id=header>Site</div><div><header><h1>Title</h1></header><p>Story": [
            "Title",
            "Story",
        ],
        f"<article class=comments-open><h1>Title</h1></article><p>{generate_text(99, 2)}": [
            "Title"
        ],
        "<b><article><p>Mis</b>nested<p>Cut off</p><div cla": ["Misnested", "Cut off"],
        "<p>&#" + "9" * 5000 + ";</p>" + "<a " * 50_000: ["\N{REPLACEMENT CHARACTER}"],
        "<div>" * 5000 + long_text: [long_text],
    }
    cases = [
        (f"http://{n}.example", *page)
        for n, page in enumerate(expected_blocks_by_html.items())
    ]
    assert_extracted_blocks(spark, cases)


def test_handles_empty_input(spark):
    assert_extracted_blocks(spark, [])


def test_pages_are_parsed_and_searched_once(spark, tiny):
    plan = get_executed_plan(
        extract_main_text(load(spark, tiny, "pages"), shard_bytes=4000)
    )
    assert len(re.findall(r"ArrowEvalPython \[html_blocks", plan)) == 1
    for udf_name in ("find_repeats", "list_pages", "count", "extract"):
        assert plan.count(f" {udf_name}(page_id") == 1
