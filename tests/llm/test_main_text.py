"""Tests for main text extraction. All pages, notices and reader comments are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafledger.llm.html_blocks import parse_blocks
from leafledger.llm.main_text import extract_main_text, extract_site_main_texts
from leafledger.llm.queries import page_texts
from leafledger.llm.suffix_array import count_owners, build_suffix_array
from leafledger.runtime import input_bytes, shuffle_partitions
from tests.llm.corpus import LONG_TEXT, collect_by_id, generate_text
from tests.support.tables import create_df, read_records, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = "We keep small files on your device so that this site remembers you"


def extract_site_texts(pages):
    return extract_site_main_texts([parse_blocks(page) for page in pages], min_repeat=8)


def make_unmarked_page(page_id, paragraphs):
    """Render an article in a template with no semantic tags or meaningful class names."""
    return f"""<div class=a><div>Home</div><div>Shop</div></div>
        <div class=b>{generate_text(-1 - page_id % 5, 12)}</div>
        <div class=c>{"".join(f"<p>{text}" for text in paragraphs)}</div>
        <div class=d>Tell a friend</div><div class=e>{COOKIE_NOTICE}, visitor {page_id}</div>"""


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 5))
def test_suffix_array_and_repeat_counts_match_brute_force(values, length):
    values.append(-1)
    positions = range(len(values))
    assert build_suffix_array(np.array(values)).tolist() == sorted(
        positions, key=lambda start: values[start:]
    )
    owner_counts = count_owners(
        np.array(values), np.full(len(values), length), np.array(positions) // 9
    )
    assert owner_counts.tolist() == [
        len(
            {
                j // 9
                for j in positions
                if values[j : j + length] == values[i : i + length]
            }
        )
        for i in positions
    ]


def test_repeat_detection_removes_template_but_keeps_quotes_and_duplicates():
    articles = [[generate_text(n, 40), generate_text(n + 100, 3)] for n in range(20)]
    for article in articles[:4]:
        article.append(generate_text("quoted", 60))
    articles += [articles[5], [articles[6][0], "An update."]]
    pages = [make_unmarked_page(n, article) for n, article in enumerate(articles)]
    assert extract_site_texts(pages) == ["\n\n".join(article) for article in articles]
    assert COOKIE_NOTICE in extract_site_texts(pages[:1])[0]


def test_removes_common_inline_notice_and_keeps_unique_text():
    pages = [
        f"<article><p>The {generate_text(n, 30)} {COOKIE_NOTICE} end{n}</p><p>{COOKIE_NOTICE}"
        for n in range(6)
    ]
    assert extract_site_texts(pages) == [
        f"The {generate_text(n, 30)} end{n}" for n in range(6)
    ]


def test_keeps_article_when_all_pages_are_near_duplicates():
    articles = [f"{generate_text(0, 400)} {n}" for n in range(5)]
    assert (
        extract_site_texts([f"<article><p>{text}</p></article>" for text in articles])
        == articles
    )


@pytest.mark.parametrize(("tag", "n_copies"), [("div", 3), ("article", 40)])
def test_keeps_body_and_removes_template_of_edited_copies(tag, n_copies):
    rng = random.Random(0)
    words = generate_text(0, 200).split()
    variants = [
        [w if rng.random() > 0.05 else f"e{n}" for w in words] for n in range(n_copies)
    ]
    articles = [
        [" ".join(variant[start : start + 40]) for start in range(0, 200, 40)]
        for variant in variants
    ]
    pages = [
        f"<div class=a>{COOKIE_NOTICE}</div><{tag}><p>{'<p>'.join(a)}</{tag}>"
        for a in articles
    ]
    assert extract_site_texts(pages) == ["\n\n".join(article) for article in articles]


def test_keeps_unique_text_in_mostly_repeated_slot():
    parts = [
        (generate_text(f"lead {n // 2 if n < 12 else n}", 20), generate_text(n, 60))
        for n in range(20)
    ]
    pages = [
        f"<article><p class=lead>{lead}<p>{body}</article>" for lead, body in parts
    ]
    assert extract_site_texts(pages) == list(map("\n\n".join, parts))
    unmarked_pages = [page.replace("article", "div") for page in pages]
    assert extract_site_texts(unmarked_pages)[12:] == list(map("\n\n".join, parts[12:]))


def reference_remove_boilerplate(pages):
    """Remove word 8-grams found on most pages, and drop blocks that consist mostly of them."""

    def get_ngrams(words):
        return [
            tuple(words[start : start + 8]) for start in range(max(1, len(words) - 7))
        ]

    page_counts = Counter(
        ngram
        for page in pages
        for ngram in {ngram for block in page for ngram in get_ngrams(block)}
    )

    def clean_block(words):
        common_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if 2 * page_counts[ngram] > len(pages)
        ]
        remaining = [
            word
            for i, word in enumerate(words)
            if not any(0 <= i - start < 8 for start in common_starts)
        ]
        return " ".join(remaining) if 2 * len(remaining) >= len(words) else ""

    return ["\n\n".join(filter(None, map(clean_block, page))) for page in pages]


@pytest.mark.parametrize("cohort_pages", [7, 500])
def test_boilerplate_removal_on_unmarked_pages_matches_reference(spark, cohort_pages):
    def make_blocks(host, n):
        def make_passage(name, n_words):
            return generate_text(f"{host} {name}", n_words, 10**9).split()

        quote = make_passage("quote", 15) if n < 25 * (host + 1) / 4 else []
        body = make_passage(f"{n} a", 30) + quote + make_passage(f"{n} b", 20)
        return [
            make_passage("menu", 3),
            body,
            make_passage(f"{n} c", 9),
            make_passage("end", 20) + [f"day{n}"],
        ]

    sites = {host: [make_blocks(host, n) for n in range(25)] for host in range(3)}
    html_by_host = {
        host: [
            "".join(f"<div>{' '.join(block)}</div>" for block in page) for page in pages
        ]
        for host, pages in sites.items()
    }
    expected = [
        text for pages in sites.values() for text in reference_remove_boilerplate(pages)
    ]
    assert {len(text.split()) for text in expected} == {59, 74}
    assert run_extraction(spark, html_by_host, cohort_pages=cohort_pages) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt;\n &#233;&nbsp;&#x41;", "a&b <i> é A"),
        ("<p>un<b>bro</b>ken<br>on<p>next", "unbroken on\n\nnext"),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>no -->yes',
            "yes",
        ),
        (
            "<header>top</header><nav>menu</nav>body<aside>side</aside><footer>foot",
            "body",
        ),
        (
            "<div id=cookieBar>no</div><p>yes<div class='user-comments'><p>no</div>too",
            "yes\n\ntoo",
        ),
        (
            "<div class=has-sidebar><p hidden>no<p style='display: none'>no<p>yes</div>",
            "yes",
        ),
        ("<p>yes<form><label>Name</label><input><button>Send</button></form>", "yes"),
        ("<form><h1>Title</h1><p>All in one form</form>", "Title\n\nAll in one form"),
        (
            "<ul><li><a>One</a><li><a>Two</a></ul><p>See <a>this</a> page",
            "See this page",
        ),
        (
            "<p>no<article><header><h1>Title</h1></header><ul><li>a<li>b</ul>",
            "Title\n\na\n\nb",
        ),
        ("<article class='post comments-open'><p>yes</article>", "yes"),
        ("<div class='content sidebar-left'><main><p>yes</main><p>no</div>", "yes"),
        ("<main><p>yes<div id=comments><article><p>no</article></div></main>", "yes"),
        (
            "<main><article><h1>Title</h1><p>yes</article><p>no no no</main>",
            "Title\n\nyes",
        ),
        ("<h1>Title</h1><article><p>a b c d</article><p>no", "Title\n\na b c d"),
        (
            "<p>no<div><h1>Title</h1><p>a b c d e f</div><div>no</div>",
            "Title\n\na b c d e f",
        ),
        (
            "<div id=header>no</div><div><h1>A long title</h1></div><p>yes",
            "A long title\n\nyes",
        ),
        (
            "<div class=content-sidebar-wrap><article><p>yes</article><aside>no</aside></div>",
            "yes",
        ),
        (
            "<div class='widget Blog'><article>yes</article></div><div class=widget>no</div>",
            "yes",
        ),
        (
            "<h1>Title</h1><div class=elementor-widget-container><p>yes</div>",
            "Title\n\nyes",
        ),
        ("<article><p>a b c<section id=related-work><p>yes</section>", "a b c\n\nyes"),
        ("<article><h2 id=social-history>Then</h2><p>yes", "Then\n\nyes"),
        (
            "<form><nav>no</nav><h2>Title</h2><p>yes<div class=share>no</div></form>",
            "Title\n\nyes",
        ),
        (
            "<article><p>yes<div class=share-buttons>no no</div><div class=ad-slot>no no",
            "yes",
        ),
        (
            "<article>yes</article><div class=related-posts><article>no no no</article></div>",
            "yes",
        ),
        (f"<div class=comments><article><p>{generate_text(0, 99)}</article></div>", ""),
        ("<div class=sidebar>no</div>", ""),
        ("</div></p>a < b<![odd]><div>" * 3, "a < b\n\na < b\n\na < b"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup(page, text):
    assert extract_site_texts([page]) == [text]


def test_splits_skewed_host_and_processes_hosts_independently(spark, like_a_cluster):
    articles = [generate_text(n, 30) for n in range(300)]
    records = [
        (n, f"http{'s' * (n % 2)}://www.Hot.example/{n}", make_unmarked_page(n, [text]))
        for n, text in enumerate(articles)
    ]
    records.append(
        (300, "https://other.example/", f"<div class=e>{COOKIE_NOTICE}</div>")
    )
    result_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, records), cohort_pages=60
    )
    assert collect_by_id(result_df, "text") == [*articles, COOKIE_NOTICE]


def run_extraction(spark, sites, **cohort_options):
    url_html_pairs = [
        (f"https://{host}.example", page) for host in sites for page in sites[host]
    ]
    records = [(n, *page) for n, page in enumerate(url_html_pairs)]
    return collect_by_id(
        extract_main_text(create_df(spark, PAGES_SCHEMA, records), **cohort_options),
        "text",
    )


def test_removes_block_repeated_on_few_pages_of_large_host(spark):
    articles = [generate_text(n, 30) for n in range(80)]
    blocks = (
        3 * [f"<div class=a>{COOKIE_NOTICE}</div>"]
        + 2 * ["<div class=b>Ferns</div>"]
        + 75 * [""]
    )
    pages = [
        f"<div class=c>{text}</div>{block}"
        for text, block in zip(articles, blocks, strict=True)
    ]
    assert run_extraction(spark, {"large": pages}, cohort_pages=4) == articles


def test_removes_notice_inside_articles_of_large_pages(spark):
    articles = [generate_text(n, 30) for n in range(12)]
    pages = [
        f"<script>{'x' * 2**20}</script><article><p>{text}<p>{COOKIE_NOTICE}"
        for text in articles
    ]
    assert run_extraction(spark, {"heavy": pages}) == articles


def make_mixed_page(seed):
    """Generate a page of rare, common or unique passages in slots that are main content on some pages."""
    rng = random.Random(seed)
    parts = [rng.choice(["", "<div>", "<div role=main>", "<article>"])]
    for _ in range(rng.randrange(7)):
        slot, n_passages = rng.choice(
            [("p", 2), ("p", 999), ("p class=a", 12), ("h2", 40)]
        )
        passage_id = rng.randrange(n_passages)
        parts.append(
            f"<{slot}>{generate_text(passage_id, 1 + (passage_id * 5 + 11) % 16)}</{slot.split()[0]}>"
        )
    return "".join(parts)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"cohort_pages": 1}, {"cohort_pages": 12}, {"cohort_bytes": 2_000}],
    ids=str,
)
def test_output_matches_whole_host_extraction_at_any_cohort_size(spark, sizes):
    def make_notice_pages(n_with_notice):
        return [
            f"<article><p>{generate_text(n, 30)}<p>{COOKIE_NOTICE * (n < n_with_notice)}"
            for n in range(12)
        ]

    sites = {
        "half": make_notice_pages(6)
        + 20 * make_notice_pages(6)[:1]
        + make_notice_pages(6)[1:3],
        "most": make_notice_pages(7) + 20 * make_notice_pages(7)[-1:] + 20 * [""],
        "near": [
            f"<article><p>{generate_text(0, 400)} {n}</article>" for n in range(15)
        ],
        "unmarked": [
            make_unmarked_page(n, [generate_text(n // 2, 40), generate_text(n + 50, 9)])
            for n in range(20)
        ],
        "blank": 15 * [""],
        **{
            f"mixed{k}": [make_mixed_page(f"{k} {n % 25}") for n in range(30)]
            for k in range(6)
        },
    }
    expected_by_host = {
        host: extract_site_texts(pages) for host, pages in sites.items()
    }
    assert (
        COOKIE_NOTICE in expected_by_host["half"][0]
        and COOKIE_NOTICE not in expected_by_host["most"][0]
    )
    assert run_extraction(spark, sites, **sizes) == [
        text for texts in expected_by_host.values() for text in texts
    ]


def test_duplicate_pages_are_spread_across_partitions_and_counted_once(spark):
    records = [
        (n, f"https://copies.example/{n}", f"<article><p>{COOKIE_NOTICE}")
        for n in range(600)
    ]
    result_df = extract_main_text(
        create_df(spark, PAGES_SCHEMA, records), cohort_pages=40
    )
    result_df = result_df.selectExpr("*", "spark_partition_id() AS task")
    texts, partition_ids = zip(*collect_by_id(result_df, "text", "task"), strict=True)
    assert list(texts) == 600 * [COOKIE_NOTICE]
    assert np.bincount(partition_ids).max() < 300


def test_returns_text_for_every_edge_case_row(spark):
    records = [
        (None, None, None),
        (1, "", ""),
        (2, "::", "<p>"),
        (3, "a.example", LONG_TEXT),
    ]
    records += 3 * [(4, "b.example", f"<p>{COOKIE_NOTICE}")]
    pages_df = create_df(spark, PAGES_SCHEMA, records).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS cohort"
    )
    texts = ["", "", "", LONG_TEXT, COOKIE_NOTICE, COOKIE_NOTICE, COOKIE_NOTICE]
    assert rows(extract_main_text(pages_df)) == [
        (*r[:2], text) for r, text in zip(records, texts)
    ]


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_article(page_html):
        blocks = re.split(
            "<(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        return "\n\n".join(filter(None, blocks))

    pages = sorted(read_records(medium_dir, "pages"), key=lambda page: page["page_id"])
    expected = [(text := extract_article(page["html"]), len(text)) for page in pages]
    assert collect_by_id(page_texts(spark, medium_dir), "text", "n_chars") == expected


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    texts = [generate_text(n, 200) for n in range(30)]
    records = [
        (n, f"https://site{n}.example", f"<p>{text}") for n, text in enumerate(texts)
    ]
    create_df(spark, PAGES_SCHEMA, records).write.parquet(f"{tmp_path}/pages")
    pages_df = spark.read.parquet(f"{tmp_path}/pages")
    monkeypatch.setattr("leafledger.runtime.MAX_TASK_BYTES", input_bytes(pages_df) // 2)
    result_df = extract_main_text(pages_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual_texts, partition_ids = zip(
        *collect_by_id(result_df, "text", "task"), strict=True
    )
    assert list(actual_texts) == texts
    assert max(partition_ids) >= shuffle_partitions(spark)
