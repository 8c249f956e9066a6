"""Test main text extraction on synthetic pages, with and without semantic markup."""

import random
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlake.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    learn_weights,
)
from ledgerlake.llm.jobs import page_texts
from ledgerlake.llm.markup import parse_page
from tests.llm.corpora import (
    collect_by_id,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
)


def make_pages_df(spark, html_pages):
    return table(spark, "page_id long, html string", enumerate(html_pages))


def extract_texts(spark, html_pages, weights):
    rows = collect_by_id(
        extract_main_text(
            with_conflicting_columns(make_pages_df(spark, html_pages), "text"), weights
        ),
        "page_id",
    )
    return [rows[page_id]["text"] for page_id in range(len(html_pages))]


def generate_page(rng, container_tag):
    """Return the HTML and main text of a page whose link lists and footer have no semantic markup."""
    blocks = [
        prose(rng, 6),
        *(prose(rng, rng.randint(5, 60)) for _ in range(rng.randint(3, 6))),
    ]
    links = "".join(f"<div><a href='/{n}'>{prose(rng, 3)}</a></div>" for n in range(6))
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    html = f"<body>{links}<{container_tag}>{body}</{container_tag}>{links}<div>{prose(rng, 12)}</div>"
    return html, " ".join(blocks)


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(1)
    return learn_weights(
        make_pages_df(
            spark, [None, "", *(generate_page(rng, "article")[0] for _ in range(50))]
        )
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    subarray_sums = (
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )
    assert sum(scores[start:end]) == max(subarray_sums)


@given(st.lists(st.sampled_from([*"<> &p", "</", "li", "nav", "<!--", '="', "script"])))
def test_parser_handles_malformed_markup(fragments):
    assert all(token.words >= 0 for token in parse_page("".join(fragments)).tokens)


def test_weights_reward_words_and_penalize_tags(weights):
    assert all(
        (weights.of(*key) < 0) == key[1].startswith("<") for key in weights.counts
    )
    assert weights.of("densest", "p") > 100 * weights.of("elsewhere", "div")
    assert weights.of("elsewhere", "<div") < 100 * weights.of("densest", "<p")


def test_learned_weights_extract_text_without_semantic_markup(spark, weights):
    rng = random.Random(2)
    html_pages, texts = zip(*(generate_page(rng, "div") for _ in range(100)))
    assert extract_texts(spark, html_pages, weights) == list(texts)
    article, footer = prose(rng, 900), prose(rng, 200)
    pages_with_footer = [f"<div><p>{article}</p></div><div>{footer}</div>"]
    assert extract_texts(spark, pages_with_footer, weights) == [article]
    assert extract_texts(spark, pages_with_footer, TokenWeights()) == [
        f"{article} {footer}"
    ]


@pytest.mark.parametrize(
    "layout, paragraph",
    [
        (
            "<div>{menu}</div><div><div><h1>{title}</h1><div>{body}</div></div>{talk}</div>",
            "<p>{}",
        ),
        (
            "{menu}<div><div><h1>{title}</h1>{body}</div><div>{talk}</div></div>",
            "<div>{}</div>",
        ),
        (
            "<table><tr><td>{menu}<td><b>{title}</b><br>{body}<tr><td>{talk}</table>",
            "{}<br><br>",
        ),
        (
            "<div><h1>{title}</h1>{body}{menu}</div>{talk}",
            "<section><p>{}</p></section>",
        ),
        ("<main><h1>{title}</h1>{menu}{body}</main>{talk}", "<p>{}</p>"),
    ],
)
def test_removes_unlabeled_boilerplate_across_layouts(
    spark, weights, layout, paragraph
):
    rng = random.Random(4)
    title, *blocks = (prose(rng, size) for size in (5, 70, 4, 60, 50, 9))
    sections = {
        "menu": "<p>"
        + " | ".join(f"<a href=/>{prose(rng, 2)}</a>" for _ in range(5))
        + "</p>",
        "talk": "".join(
            f"<div><div>reader</div><p>{prose(rng, 25)}</p></div>" for _ in range(4)
        ),
        "body": "".join(map(paragraph.format, blocks)),
    }
    html = layout.format(title=title, **sections)
    for token_weights in (weights, TokenWeights()):
        assert extract_texts(spark, [html], token_weights) == [
            " ".join([title, *blocks])
        ]


def test_strips_boilerplate_and_markup_and_normalizes_whitespace(spark, weights):
    filler_text = prose(random.Random(3), 300)
    html = f"""<!DOCTYPE html><HTML><head><title>Site</title><style>p > a {{}}</style></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><div id=cookieNotice>We bake</div>
        <script>var end = "</article>";</script><main><article data-note="a > b">
        <header><h1>Fish &amp;\n chips</h1><span>by someone</span></header>
        <p>Un<b>believ</b>able &lt;p&gt; &#233;<!-- <p>no -->, 1 < 2<br>next
        <p class="ad-slot">Buy now<p>  after <a href="/x">the</a> advert</p>
        <aside><p>Read also</p></aside><form><label>Mail</label><input></form><p hidden>secret</p>
        <ul><li>one<li>two</ul><section class="post-comments"><article>{filler_text}</article></section>
        </article><div><p>{filler_text}</p></div></main><footer>&copy; nobody"""
    expected = "Fish & chips Unbelievable <p> é, 1 < 2 next after the advert one two"
    assert extract_texts(spark, [html, html], weights) == [expected] * 2


def test_handles_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        "no markup at all": "no markup at all",
        "<nav>only a menu</nav><article></article>": "",
        "<p>cut off <a href='": "cut off",
        "<p>shown</p><script>never closed <p>x": "shown",
        "<article>first tie</article><div></div><article>later tie</article>": "first tie",
    }
    assert extract_texts(spark, list(cases), weights) == list(cases.values())


def test_handles_long_and_deeply_nested_pages(spark, weights):
    html_pages = [
        "<article>" + "<p><b>word </i>" * 100_000,
        "<div>" * 100_000 + "deep" + "<a b='" * 50_000,
    ]
    assert extract_texts(spark, html_pages, weights) == [
        " ".join(["word"] * 100_000),
        "deep",
    ]


def test_job_extracts_articles_from_sample_corpus(spark, sample_export):
    def build_expected_row(row):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": text,
            "n_chars": len(text),
        }

    expected = {
        row["page_id"]: build_expected_row(row)
        for row in read_stored_rows(sample_export, "pages")
    }
    assert collect_by_id(page_texts(spark, sample_export), "page_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, [], learn_weights(make_pages_df(spark, []))) == []
