"""Main text of hand-made pages. The pages are made up for the test."""

from itertools import combinations

from modelyard.llm import page_text as P


def test_marked_parts_go_and_references_are_decoded():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div><div id="cookie-notice"><p>We use cookies</p></div>
    <article><header><h1>Fish &amp; chips</h1></header><p>One  <b>bold</b>
    line.<br>Same block &copy;<p>Second<!-- no --> one &lt;b&gt;<div class="comments"><p>First!</p></div></article>
    <form><input name=q><button>Go</button></form><footer>&copy; me</footer></body></html>"""
    assert [x.text for x in P.lines_of(html)] == ["Fish & chips", "One bold line. Same block ©", "Second one <b>"]


def test_generated_ids_in_an_article_drop_nothing():
    html = """<article><h1 class="header" id="social-impact">Impact</h1><section id="related-work"><h2 id="search">Search</h2><p>One</p></section>
    <div class="section" id="notice"><p>Two</p></div><div id="search-methods" data-role="share">Three</div><p class="ad-hoc">Four</p>
    <div class="box related">Links</div><div id="comments">First!</div><ul role="navigation"><li>Next</ul></article><h2 id="share-prices">Five</h2>"""
    assert [x.text for x in P.lines_of(html)] == ["Impact", "Search", "One", "Two", "Three", "Four", "Five"]


def test_named_containers_in_an_article_go():
    for name in ("post-comments", "comment-list", "user-comments", "cookie-banner", "ad-slot", "newsletter-signup"):
        html = f'<article><p>Text</p><div class="{name} box"><p>Apart</p></div><section class="related-work"><p>More</p></section></article>'
        assert [x.text for x in P.lines_of(html)] == ["Text", "More"]


def test_unclosed_menu_does_not_swallow_the_article():
    assert [x.text for x in P.lines_of("<nav><a>Menu</a><article><p>Text</p></article>")] == ["Text"]


def test_shared_lines_is_a_longest_common_subsequence():
    for own, other in [([1, 2, 3, 2, 1], [2, 1, 2, 3]), ([1, 1, 1], [1, 1]), ([], [1]), ([4, 5], [6])]:
        got = P.shared_lines(own, other)
        best = max(n for n in range(len(own) + 1) for c in combinations(own, n) for d in combinations(other, n) if c == d)
        values = iter(other)
        assert len(got) == best and all(own[i] in values for i in got) and got == sorted(got)


def test_template_lines_are_found_from_neighbours(spark):
    def page(words):
        return f"<body><div>Site name</div><p>{words} text {words}</p><p>{words} more of it</p><div>All rights reserved</div></body>"

    rows = [(i, f"https://a.example/{i:02}", page(w), "x") for i, w in enumerate(["red", "green", "green", "green", "blue", "black"])]
    rows += [
        (20, "https://b.example/1", page("alone"), None),
        (21, None, page("no address"), None),
        (22, "https://a.example/zz", None, None),
        (23, "", "", None),
        (24, "https://a.example/long", "<article>" + "<p>word word</p>" * 20_000 + "</article>", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template string").repartition(4)
    got = {r["page_id"]: r["text"] for r in P.main_text(pages).collect()}
    for i, w in enumerate(["red", "green", "green", "green", "blue", "black"]):
        assert got[i] == f"{w} text {w}\n{w} more of it"
    assert got[20].startswith("Site name\nalone text") and got[21].endswith("All rights reserved")
    assert got[22] == got[23] == "" and got[24].count("\n") == 19_999
    assert P.main_text(pages.limit(0)).count() == 0


def test_copies_are_passed_over_and_keys_may_be_missing(spark):
    def page(words, extra=""):
        body = "".join(f"<p>{words} line {i}</p>" for i in range(40))
        return f"<body><div>Site name</div>{body}<p>{extra}</p><div>Imprint</div></body>"

    rows = [(None, "https://a.example/1", page("other"))]
    rows += [(None, f"https://a.example/2{i}", page("same", f"copy {i}")) for i in range(4)]
    rows += [(7, "https://a.example/3", page("last")), (7, "https://a.example/4", page("repeated key"))]
    for parts in (1, 5):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
        got = {r["url"]: r["text"] for r in P.main_text(pages).collect()}
        assert len(got) == len(rows)
        for text in got.values():
            assert "Site name" not in text and "Imprint" not in text and text.count("\n") >= 39
