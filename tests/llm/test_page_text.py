"""Main text of made-up pages."""

import pytest

from saleslake.llm.page_text import main_text, page_texts


@pytest.mark.parametrize(
    "page, text",
    [
        ("<html><head><title>T</title></head><body><nav>n</nav><article><h1>A &amp; B</h1><p>x<b>y</b>z \n w<p>q<br>r</article><footer>f</footer>", "A & B xyz w q r"),
        ("<article>a<div class='comments'>no</div><aside>no</aside><form>no</form><script>'</p>'</script><!-- <p> -->b</article>", "a b"),
        ("<div class='site-content has-sidebar'><div class='post no-comments'><article>a</article></div></div>", "a"),
        ("<div class='site-content has-sidebar'>a<div class='comment-list'>no</div><div id='site-footer'>no</div><div class='x ad-wrapper'>no</div></div>", "a"),
        ("<form id='page'><nav>n</nav><main>a</main></form><div class='related'><article>no</article></div>", "a"),
        ("<div class='sidebar'><article>a</article></div>", "a"),
        ("<div>a</div><aside><article>no</article></aside>", "a"),
        ("<article>a" + "".join(f"<div class='{name}'>no</div>" for name in ("comment-thread", "reader-comments", "newsletter-signup", "advertisement-label", "sponsored-content", "related-articles", "adsbygoogle", "x Site_Notice")) + "b</article>", "a b"),
        ("<div class='with-sidebar'>a<p class='shared adverbs'>b</p></div>", "a b"),
        ("plain &lt;text&gt; &#233;", "plain <text> é"),
        ("<p>a</i></p></div>b < c <p title='>'>d", "a b < c d"),
        ('<p class="x>a</p>', "a"),
        ("<script>never closed", ""),
        ("", ""),
    ],
)
def test_main_text(page, text):
    assert main_text(page, set()) == text


def test_deep_nesting_and_long_pages():
    assert main_text("<div>" * 3000 + "x" + "</div>" * 3000, set()) == "x"
    assert main_text("<div><article>" + "<div>" * 3000 + "x" + "</div>" * 3000 + "<p>after</p></article></div>", set()) == "x after"
    assert main_text("<div><article><table>" + "<tr><td>x" * 300 + "</table><p>after</article></div>", set()) == "x " * 300 + "after"
    assert len(main_text("<b>" * 100_000 + "x</i>" * 100_000, set())) == 100_000
    assert len(main_text("<p>" + "word " * 400_000, set())) == 5 * 400_000 - 1


def test_templates_go_and_sentences_stay(spark):
    box = "<div><ul><li>Home</li><li>Archive</li></ul></div>"
    rows = [(i, f"https://site.example/{i}", f"<body>{box}<p>Same opening.</p><div>Story {i}</div></body>") for i in range(8)]
    rows += [(50, "https://other.example/", f"<body>{box}x</body>"), (51, None, None), (52, "no host", ""), (52, "no host", "")]
    got = sorted((r.page_id, r.text, r.n_chars) for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    want = [(i, f"Same opening. Story {i}", 21) for i in range(8)] + [(50, "Home Archive x", 14), (51, "", 0), (52, "", 0), (52, "", 0)]
    assert got == want
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    box = "<div>Home</div>"
    rows = [(i, f"https://site.example/{i}", f"<body>{box}<div>Story {max(i, 10)}</div></body>") for i in range(20)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {max(i, 10)}" for i in range(20)}
