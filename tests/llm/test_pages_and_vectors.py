"""Operators on pages and embeddings, against plain versions over small rows made up for the tests."""

import time

import numpy as np

from starmart.llm.pages import Page, extract_pages
from starmart.llm.top_matches import top_matches
from starmart.llm.vector_copies import near_vectors


def test_page_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><article class="post"><h1>A &amp; B</h1>
      <p>one <b>two<br>three<p>four&nbsp; five<script>var t="</p>";</script><aside>no</aside><!-- <p>no --><div class='ad'>no</div></article>
      <section class="comments"><article>me too</article></section><footer>&copy;</footer>"""
    assert Page(page).text(frozenset()) == "A & B\none two three\nfour five"
    assert Page("just text").text(frozenset()) == "just text"


def test_names_drop_only_what_they_name():
    page = """<body><div class="site no-sidebar"><div class="content sidebar"><article class="post category-social"><h1 id="search">Title</h1>
      <section id="related-work"><h2 id="search-algorithms">Search</h2><p>A long paragraph of the article.</section><section id="comments"><p>On comments</section></article></div>
      <div class="comments-area">no</div><div id="site-footer">no</div><div class="ad-300x250">no</div></div>"""
    text = Page(page).text(frozenset())
    assert text == "Title\nSearch\nA long paragraph of the article.\nOn comments"


def test_teasers_do_not_replace_the_main_text():
    teasers = "<article>Teaser one</article><article>Teaser two</article>"
    body = "<p>The long text that this page is about."
    assert Page(f"<main>{body}</main>{teasers}").text(frozenset()) == "The long text that this page is about."
    assert Page(f"<div>{body}</div>{teasers}").text(frozenset()) == "The long text that this page is about.\nTeaser one\nTeaser two"
    assert Page(f"<article>{body}</article><div>Menu</div>").text(frozenset()) == "The long text that this page is about."


def plain(source):
    return Page(source).text(frozenset())


def test_what_holds_the_article_is_kept():
    assert plain("<body><form action=/><div><h1>Title</h1><p>The whole page stands in a form.</p></div></form>") == "Title\nThe whole page stands in a form."
    assert plain("<article><h1>A</h1><p>The text of the article.</p><form><label>Name</label><input></form></article>") == "A\nThe text of the article."
    assert plain("<header>Site</header><article><header><h1>Title</h1></header><p>Text.</p></article>") == "Title\nText."


def test_controls_within_a_sentence_are_words():
    assert plain("<p>Press <button>OK</button> to <label>go</label> on.</p><button>Share</button>") == "Press OK to go on."


def test_quotes_outside_values_are_text():
    assert plain("<p class=it's>Hello world. It's good</p>") == "Hello world. It's good"
    assert plain("""<p title=5">Five inches</p><p title='a > b' class = "x">Next</p>""") == "Five inches\nNext"


def test_long_broken_pages_take_little_time():
    started = time.process_time()
    assert len(plain("<a " * 350_000)) > 1_000_000
    plain("<b>" * 100_000 + "</i>" * 100_000 + "<div></div>" * 50_000)
    assert time.process_time() - started < 10


def test_odd_tables_of_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.example/1", "<p>One", "x", 2)] * 2, "page_id long, url string, html string, template string, _part int")
    assert [tuple(r) for r in extract_pages(pages).collect()] == [(1, "http://a.example/1", "One", 3)] * 2
    assert extract_pages(pages.where("false")).count() == 0


def test_quoted_paragraphs_are_no_template(spark):
    quoted = "This long passage is quoted by many of the articles, though not by most of them, and belongs to each of their texts."
    story = lambda i: "".join(f"<p>{text}</p>" for text in ([quoted] if i % 3 == 0 else []) + [f"Story {i} is told here."])
    rows = [(i, f"http://site.example/{i}", f"<body>{story(i)}</body>") for i in range(330)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sum(r["text"].startswith(quoted) for r in found) == 110


def test_site_template_is_removed(spark):
    page = "<body><div>Welcome to our site</div><p>Story {}</p></body>"
    rows = [(i, "http://Site.example/" + str(i), page.format(i)) for i in range(12)] + [(20, "http://other.example", page.format(20)), (21, None, None), (22, "http://site.example", "")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == (f"Story {i}", len(f"Story {i}")) for i in range(12))
    assert found[20][0] == "Welcome to our site\nStory 20" and found[21] == found[22] == ("", 0)


def test_each_language_of_a_site_has_its_template(spark):
    menus = [f"<div>{' '.join(f'<a href=/{lang}/{i}>{lang} {i}</a>' for i in range(8))}</div>" for lang in ("en", "de", "fr")]
    rows = [(i, f"http://site.example/{i}", f"<body>{menus[i % 3]}<p>Story {i}</p><p>Yes {i % 3}</p></body>") for i in range(330)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {i}\nYes {i % 3}" for i in range(330)}


ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] + [1.0] * 7, 1), (903, [None] + [1.0] * 7, 1), (904, [], 1), (905, [1.0, 2.0], 1)]


def vectors(spark, count):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(count // 4, 8))
    rows = np.concatenate([base, base, base + rng.normal(size=base.shape) * 0.05, rng.normal(size=base.shape)])
    rows = [(i, [float(x) for x in np.float32(v / 8)], i % 2 if i % 9 else None) for i, v in enumerate(rows)]
    return rows, spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>, label int")


def test_top_matches_equal_all_scores(spark):
    rows, table = vectors(spark, 400)
    ids, whole = np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows]))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_matches(table.where("vec_id < 900"), table.where("vec_id % 50 = 0")).collect()}
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        assert [found[query, rank + 1] for rank in range(5)] == [(i, int(scores[i])) for i in best]
    assert top_matches(table.limit(0), table).count() == 0


def test_near_vectors_equal_all_cosines(spark):
    rows, table = vectors(spark, 400)
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([-1 - r[0] if r[2] is None else r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    links = np.array([found[i]["n_links"] for i in range(400)])
    expected = linked.sum(axis=1) - 1
    assert (links <= expected).all() and links.sum() >= 0.9 * expected.sum()
    assert all(found[r[0]]["kept"] and found[r[0]]["n_links"] == 0 for r in ODD)


def test_top_matches_of_repeated_and_huge_vectors(spark):
    rows = [(1, [1.0, 2.0], 0)] * 8 + [(i, [float(i), 1.0], 0) for i in range(2, 9)] + [(20, [1e30, 0.0], 0), (21, [-1e30, 0.0], 0), (None, [5.0, 5.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = [tuple(r) for r in top_matches(table, table.where("vec_id in (1, 20)")).orderBy("query_id", "rank").collect()]
    # All scores of the huge query are held at the largest bigint, so ids decide.
    assert [r[:3] for r in found] == [(1, i + 1, v) for i, v in enumerate((20, 8, 7, 6, 5))] + [(20, i, i) for i in range(1, 6)]
    assert top_matches(table.where("false"), table).count() == 0
