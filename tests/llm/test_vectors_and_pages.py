"""Vector search, page texts and URL rules on small made-up rows."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velora.llm import pages, search, urls


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)).round(1).tolist()
    vectors[10:40] = [vectors[0]] * 30  # copies tie
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000, None), (1001, [None, 1.0]), (1002, [float("nan")]), (1003, [float("inf")])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in search.top_matches(df, F.col("vec_id") % 10 == 0).collect()} == expected
    assert search.top_matches(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert search.top_matches(df.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


# A made-up page with menus, adverts, comments and an article.
PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li>menu</ul></nav><div class="ad">buy</div>
<article><h1>Head &amp; tail {n}</h1><p><b>first<br>line {n}<p>second {n} &lt;b&gt; <i>x</i>y<div class="comments"><p>nice!</p></div><p>Share this</p>
</article><aside>more</aside><form>mail</form><script>var a="</p>";</script><footer>end</footer></body></html>"""


def test_page_texts(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.replace("{n}", str(i))) for i in range(8)]
    rows += [(100, None, None), (101, "http://b.example", ""), (102, "http://b.example", "plain <b>text"), (103, "x", PAGE.replace("{n}", "z"))]
    found = {r.page_id: r for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i].text for i in range(8)] == [f"Head & tail {i}\n\nfirst line {i}\n\nsecond {i} <b> xy" for i in range(8)]
    assert (found[100].text, found[101].text, found[102].text) == ("", "", "plain text")
    assert found[103].text == "Head & tail z\n\nfirst line z\n\nsecond z <b> xy\n\nShare this" and found[103].n_chars == len(found[103].text)


def test_text_on_all_pages_of_a_host_is_template():
    made = [f"<body><div><p>Our site</p></div><div><p>story {i}</p></div></body>" for i in range(8)]
    assert pages.main_texts(made) == [f"story {i}" for i in range(8)]
    assert pages.main_texts(made[:1]) == ["Our site\n\nstory 0"]


def test_template_inside_articles():
    def page(*texts):
        return f"<body><article>{''.join(f'<p>{t}</p>' for t in texts)}</article></body>"

    made = [page(f"story {i}", "Share this") for i in range(8)]
    assert pages.main_texts(made) == [f"story {i}" for i in range(8)]
    assert pages.main_texts(made[:1] * 8) == ["story 0\n\nShare this"] * 8
    long = "a long story that many pages tell"
    near = [page(f"{i}", long, "Share this") for i in range(50)]
    assert pages.main_texts(near) == [f"{i}\n\n{long}\n\nShare this" for i in range(50)]
    assert pages.main_texts(near + made)[:50] == [f"{i}\n\n{long}" for i in range(50)]


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'>{}<div class='sidebar'>more</div></div>",
    "<div class='layout no-sidebar'>{}</div>",
    "<div class='sidebar-left'><div class='menu'>more</div>{}</div>",
    "<form><div class='header'>site</div>{}<footer>end</footer></form>",
    "<main><div class='with-widget social'>{}</div></main>",
    "{}<div class='related'><article>more</article></div><aside><article>more</article></aside>",
])
def test_marks_around_an_article_do_not_drop_it(page):
    article = "<article><div class='post-header'><h1>Head</h1></div><div class='banner'><h1>Top</h1>buy</div><p>a story<div class='comments'>nice!</div></article>"
    assert pages.main_texts([page.format(article)]) == ["Head\n\nTop\n\na story"]


def test_form_around_a_page_without_an_article():
    page = "<form><div class='menu'>more</div><div>a long story</div><button>send</button></form>"
    assert pages.main_texts([page, f"{page}<p>{'story ' * 9}</p>"]) == ["a long story", " ".join(["story"] * 9)]


def test_only_what_an_element_holds_is_skipped():
    page = """<article><p>one<svg class="a>b" /><p>two<math/><p>three<svg><title/><svg><text>x</text></svg><text>y</text></svg><p>four
    <object data="a"><p>five<select><option>z</select><!-- </object> --><p>six<noscript>w</noscript><script>"<svg>"</script><p>seven<style>p{}</article>"""
    assert pages.main_texts([page]) == ["one\n\ntwo\n\nthree\n\nfour\n\nfive\n\nsix\n\nseven"]


def test_url_rules_and_model(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    given = ["https://A.Example.ORG/es/1?x", "http://example.org/en/2", "http://example.org/en/17#a", "http://notexample.org", None, "no scheme/es/",
             "http://casino-win.example/a", "http://garden.example/a"]
    # made-up labels
    labelled = spark.createDataFrame([(f"http://{p}{w}.example/{p}", b) for w, b in (("casino", 1), ("casino-win", 1), ("garden", 0), ("museum", 0))
                                      for p in ("", "m.", "www.")], "url string, blocked int")
    df = spark.createDataFrame(list(enumerate(given)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: r for r in urls.judge(df, labelled, rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(6)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/2", "org/"), ("example.org", "/en/17", "example.org/en/1"),
        ("notexample.org", "", None), ("", "", None), ("", "", None)]
    assert [found[i].verdict for i in (0, 1, 2, 6, 7)] == ["block", "allow", "block", "block", "allow"]
    assert urls.judge(df, labelled.limit(0), rules).where("verdict = 'allow'").count() == 6


def test_names_of_sections_do_not_drop_their_text():
    page = """<article><p>one<section id="search-results"><p>two</section><section class="related-work">three</section><p class="ad-hoc">four
    <h2 class="widget-title">five</h2><div class="comment-list">nice!</div><div class="ad">buy</div><p>six</article>"""
    assert pages.main_texts([page]) == ["one\n\ntwo\n\nthree\n\nfour\n\nfive\n\nsix"]
    assert pages.main_texts([page.replace("article", "div")]) == pages.main_texts([page])


def test_deep_and_long_pages():
    deep = f"<article>{'<div>' * 5000}a story"
    assert pages.main_texts([deep] * 3) == ["a story"] * 3

    def page(n):
        return "".join(f"<p id='p{n}-{i}' class='c{i}'>part {i} of {n}</p>" for i in range(2000)) + "<p>Our site</p>"

    assert pages.main_texts([page(n) for n in range(8)]) == ["\n\n".join(f"part {i} of {n}" for i in range(2000)) for n in range(8)]


def test_matching_equals_brute_force():
    """The largest matching of small random trees, against trying every choice of children."""
    draw = random.Random(2)

    def tree(depth):
        return {label: tree(depth - 1) for label in draw.sample("abcd", draw.randint(0, 4))} if depth else {}

    def largest(a, b):
        both = [label for label in a if label in b]
        order, best = list(b), 0
        for n in range(len(both) + 1):
            for some in combinations(both, n):
                if [order.index(x) for x in some] == sorted(order.index(x) for x in some):
                    best = max(best, sum(1 + largest(a[x], b[x]) for x in some))
        return best

    def listed(node, paths, at=0):
        return [at, *(place for label, below in node.items() for place in listed(below, paths, paths[at, label]))]

    for _ in range(200):
        a, b, paths = tree(3), tree(3), pages.Paths()
        found = pages.matched(tuple(listed(a, paths)), tuple(listed(b, paths)), paths)
        assert len(found) == 1 + largest(a, b) and all(paths.above[place] in found for place in found)
