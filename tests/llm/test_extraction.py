"""Test per-host wrapper induction and extraction of full articles without boilerplate. All pages are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leaktrace.llm.extraction import (
    MAX_PATTERNS,
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from leaktrace.llm.markup import tokenize
from leaktrace.llm.wrappers import Pattern, build_page_pattern
from tests.compare import assert_rows_equal
from tests.llm.corpus import prose

PAGE_SCHEMA = "page_id long, url string, html string"
TAGS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<h1>",
    "<a href=x>",
    "<br>",
    "<!--",
    "<",
    "one",
    "two",
    "&amp;",
]


def induce_wrapper(*pages: str) -> Pattern:
    wrapper, *other_patterns = (build_page_pattern(tokenize(page))[0] for page in pages)
    for pattern in other_patterns:
        wrapper.absorb(pattern)
    return wrapper


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>A<dd>1<dt>B<dd>2</dl><ul><li>x</ul>",
        "<h1>Books</h1><p>New</p><h2>Bob</h2><dl><dt>C<dd>3</dl><ul><li>y<li>z</ul>",
    )
    assert str(Pattern.from_json(wrapper.to_json())) == (
        "<h1>#constant</h1><p>#constant</p>?<h2>#slot</h2>"
        "<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl><ul><li>#slot</li>+</ul>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;\n\t b&#x1F600;<b>c</b> &lt;p&gt;<p><b>d<br></p>",
            "a & b😀c <p>\nd",
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">1 < 2</P>',
            "1 < 2",
        ),
        ("plain text", "plain text"),
        ("<nav>menu</nav><form>Search</form><footer>small print</footer>", ""),
        ("<div>" * 5000 + "deep<p>er", "deep\ner"),
        ("<p>cut off<script>var", "cut off"),
        (
            '<header><h1>Site</h1></header><div class="cookieNotice">We use cookies</div><div class="with-sidebar">'
            "<article><header><h1>Title</h1><div>by someone</div></header><p>The story, with <a href=x>a link</a>.</p>"
            '<div class="ad-slot">Buy</div><h2>More</h2><ul><li>one<li>two</ul><p hidden>unseen</p></article>'
            '<aside>Popular</aside></div><section id="comments"><article><p>A reader says far more than the story'
            " does.</p></article></section>",
            "Title\nThe story, with a link.\nMore\none\ntwo",
        ),
    ],
    ids=[
        "references",
        "not text",
        "no markup",
        "only furniture",
        "deep",
        "cut off",
        "named furniture",
    ],
)
def test_extracts_page_text_without_wrapper(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{0}</h1><p>{1}<h2>{2}</h2><p>{3}</div><div><article><h3>Next</h3><p>A teaser</article></div>",
        '<article class="post has-comments tag-social"><h2>{0}</h2><p>{1}<h3>{2}</h3><p>{3}</article>',
        '<article><h1>{0}</h1><p>{1}<h2 id="related-work">{2}</h2><div class="overflow-hidden">{3}</div></article>',
        '<div class="post"><div class="post-header"><h1>{0}</h1><p>by someone</div><p>{1}<h2>{2}</h2><p>{3}</div>',
        "<section><h1>{0}</h1><p>{1}</section><section><h2>{2}</h2><p>{3}</section><section><li>Nice!</section>",
        "<form><label>Search</label><article><h2>{0}</h2><p>{1}<h3>{2}</h3><p>{3}</article></form>",
        "<article><h1>{0}</h1><p>{1}</p><video>Your browser is too old</video><h2>{2}</h2><p>{3}</article>",
    ],
    ids=[
        "teaser",
        "descriptive classes",
        "anchors",
        "post header",
        "chapters",
        "form around all",
        "fallback text",
    ],
)
def test_extracts_exact_article_despite_misleading_markup(layout):
    article = [prose(seed, num_words) for seed, num_words in enumerate([5, 50, 4, 40])]
    assert extract_page_text(layout.format(*article)) == "\n".join(article)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TAGS), max_size=40).map("".join),
        min_size=2,
        max_size=4,
    )
)
def test_alignment_preserves_each_block_exactly_once(pages):
    def collect_blocks(pattern: Pattern) -> list[int]:
        return pattern.blocks + [
            block for part in pattern.parts for block in collect_blocks(part)
        ]

    wrapper_json = induce_wrapper(*pages[1:]).to_json()
    wrapper, (pattern, texts) = Pattern.from_json(wrapper_json), build_page_pattern(
        tokenize(pages[0])
    )
    pattern.absorb(wrapper)
    assert (
        sorted(collect_blocks(pattern)) == list(range(len(texts)))
        and wrapper.to_json() == wrapper_json
    )


def test_learns_host_template_without_semantic_markup(frame):
    def make_page(paragraphs: list[str], seed: int) -> str:
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        menu = f"<div class=m><a href=/>{prose(-seed, 9)}</a></div>"
        return f"{menu}<div class=x>{body}<h4>Tell your friends</h4></div><div class=y>{prose(seed + 99, 30)}</div>"

    articles = [
        [prose(10 * n + i, 60) for i in range(1 + n % 4)] for n in range(12)
    ] + [["Too short to stand out."]]
    cases = [
        (f"https://News.example/{n}", make_page(lines, n), "\n".join(lines))
        for n, lines in enumerate(articles)
    ]
    cases += [
        (
            "http://copies.example/",
            "<h1>Same</h1><p>on every page</p>",
            "Same\non every page",
        )
    ] * 5
    cases += [
        (None, None, ""),
        ("", "", ""),
        ("::", f"<p>{prose(1, 100_000)}", prose(1, 100_000)),
    ]
    ids = [None, 1, 1, *range(3, len(cases))]
    pages = frame(
        [(n, url, html) for n, (url, html, _) in zip(ids, cases, strict=True)],
        PAGE_SCHEMA,
    )
    result = extract_main_text(
        pages.selectExpr("*", "1 AS host", "2 AS wrapper", "3 AS text")
    )
    assert_rows_equal(
        result,
        [
            (n, url, text, len(text))
            for n, (url, _, text) in zip(ids, cases, strict=True)
        ],
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{menu}</div>{advert}<div>{story}</div><div>{comments}</div><div><p>All rights reserved</p></div>",
        "<div><div>{menu}</div></div><div><div>{story}</div></div>{advert}<div><div>{comments}</div></div>",
        "<table><tr><td>{menu}<td>{story}<td>{advert}<tr><td>{comments}</table>",
        "<form id=page><div class=c1>{menu}</div><div class=c2>{story}</div><div class=c3>{comments}</div></form>",
    ],
    ids=["bare", "nested", "table", "numbered"],
)
def test_wrapper_extracts_articles_from_non_semantic_layouts(layout):
    articles = [
        [prose(n, 6), *(prose(10 * n + i, 50) for i in range(1 + n % 5))]
        for n in range(1, 12)
    ]
    pages = [
        layout.format(
            menu="<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>",
            advert=f"<div>{prose(-n, 12)}</div>" * (n % 2),
            story=f"<h1>{title}</h1>"
            + "".join(f"<p>{paragraph}" for paragraph in paragraphs),
            comments="".join(
                f"<div><h4>Reader {i}</h4><p>{prose(n + i, 60)}</div>"
                for i in range(n % 5)
            ),
        )
        for n, (title, *paragraphs) in enumerate(articles)
    ]
    wrapper = Pattern.from_json(induce_wrapper(*pages).to_json())
    assert [extract_page_text(page, wrapper) for page in pages] == [
        "\n".join(article) for article in articles
    ]


def test_wrapper_size_is_bounded_for_host_without_common_layout(frame):
    bodies = ["".join(f"<e{n}-{i}>x</e{n}-{i}>" for i in range(90)) for n in range(24)]
    rows = [(n, "http://a/", f"<h1>Ours</h1>{body}") for n, body in enumerate(bodies)]
    wrapper = Pattern.from_json(
        infer_wrappers(frame(rows, PAGE_SCHEMA).coalesce(2)).first()["wrapper"]
    )
    assert wrapper.size() <= MAX_PATTERNS and str(wrapper).startswith(
        "<h1>#constant</h1>"
    )


def test_learns_template_from_large_pages(frame):
    def make_page(n: int, class_names: list[str], prefix: str = "") -> tuple[str, str]:
        paragraphs = [f"Paragraph {i} of page {n}" for i in range(len(class_names))]
        body = "".join(
            f"<p class={name}>{text}</p>"
            for name, text in zip(class_names, paragraphs, strict=True)
        )
        return (
            f"<article>{prefix}{body}<h4>Tell your friends</h4></article>",
            "\n".join(paragraphs),
        )

    def to_letters(number: int) -> str:
        return "".join("abcdefghij"[int(digit)] for digit in str(number))

    indices = range(MAX_PATTERNS // 2 + 10)
    template = "".join(f"<p class=t{i % 7}>Standing text {i}</p>" for i in indices)
    cases_by_host = {
        "same-layout": [
            make_page(n, [f"x{to_letters(i)}" for i in indices]) for n in range(3)
        ],
        "own-layouts": [
            make_page(n, [f"{to_letters(n)}x{to_letters(i)}" for i in indices])
            for n in range(3)
        ],
        "long-template": [
            make_page(n, [f"c{n}"], "<aside>Popular</aside>" * (n % 2) + template)
            for n in range(3)
        ],
        "small": [make_page(n, ["c"]) for n in range(3)],
    }
    cases = [
        (n, f"http://{host}/", *case)
        for host, group in cases_by_host.items()
        for n, case in enumerate(group)
    ]
    assert all(
        induce_wrapper(html).size() > MAX_PATTERNS
        for _, url, html, _ in cases
        if "small" not in url
    )
    pages = frame([case[:3] for case in cases], PAGE_SCHEMA).repartition(2)
    assert_rows_equal(
        extract_main_text(pages),
        [(n, url, text, len(text)) for n, url, _, text in cases],
    )


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame([], PAGE_SCHEMA)).count() == 0
