"""Operators on web pages and embeddings; pages and vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from fundbars.llm import main_text, url_filter, vector_duplicates, vector_search

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header class="site-header"><h1>My Site</h1><ul class=menu><li><a href=/>Home</a><li><a href=/x>About us</a></ul></header>
<div id="cookie-consent"><p>We use cookies to improve your experience on this site. Accept?</p></div><div class="content"><h2>How to bake bread</h2>
<p>Baking bread is a simple craft that needs flour, water, salt and time. Most people learn it in a day.<p>Short &amp; <b>sweet</b>.</p><script>var a = "</p>";</script>
<form><label>Email</label><input><p>Subscribe to our newsletter now and get the best recipes.</p></form></div>
<section id=comments><article class=comment><p>Great recipe, thank you so much! I will try it with my children on the weekend.</p></article></section>
<footer><p>Copyright 2020. All rights reserved.</p></footer>"""


def test_article_is_cut_out_of_a_page():
    assert main_text.main_text(PAGE) == "How to bake bread\n\nBaking bread is a simple craft that needs flour, water, salt and time. Most people learn it in a day.\n\nShort & sweet."
    assert [main_text.main_text(x) for x in (None, "", "<nav>Home</nav>", "<", "<article>a<br>b</article>")] == ["", "", "", "", "a b"]


def test_open_head_and_formulas_lose_no_text():
    text = "Water boils at a lower temperature on high mountains."
    for start in ("<body>", "", "<body></head>"):
        assert main_text.main_text(f"<html><head><title>No</title><meta name=x><style>p{{}}</style>{start}<article><p>{text}</p></article>") == text
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E=m</annotation></semantics></math>"
    assert main_text.main_text(f"<article><p>We write {formula} for short.</p></article>") == "We write E=m for short."


def test_names_around_an_article_do_not_drop_it():
    text = "Water boils at a lower temperature on high mountains."
    for start in (
        '<div class="site has-sidebar"><div>', '<div class="site sidebar-right"><article>', '<main class="no-sidebar">', '<article class="post tag-promotion">',
        '<article class="post promotion">', '<div class="comments-open"><main>', '<div id="banner-page"><div class="share"><article>',
    ):
        assert main_text.main_text(f"<body>{start}<p>{text}</p>") == text
    for start in ("<div class=sidebar><div>", "<div class=comments><article>", "<article><div class=related-posts><article>", "<aside><article>", "<main><div class=promo>"):
        assert main_text.main_text(f"<body>{start}<p>{text}</p>") == ""


def test_frames_and_sections_with_misleading_names_stay():
    text = "Water boils at a lower temperature on high mountains."
    for start in ('<main><div class="elementor-widget-container">', '<article><div class="widget-content">', '<main><div class="post-share-text">', '<article><section id="menu-planning">'):
        assert main_text.main_text(f"<body>{start}<h2>Boiling</h2><p>{text}</p><p>{text * 4}</p>") == f"Boiling\n\n{text}\n\n{text * 4}"
        assert main_text.main_text(f"<body>{start}<p>{text}</p>") == text
    section = f"<article><p>{text * 3}</p><section id=menu-planning><h2>Plans</h2><p>{text * 3}</p></section><div class=share><p>Share this page</p></div><p>{text * 3}</p></article>"
    assert main_text.main_text(section).count("\n\n") == 3 and "Share" not in main_text.main_text(section)
    assert main_text.main_text("<div><h1>Weather words</h1><p>Rain</p><p>Soft snow</p><p>Hail</p><p>Fog</p></div>").split("\n\n") == ["Weather words", "Rain", "Soft snow", "Hail", "Fog"]
    # Some page builders put a form around everything.
    whole = "<p>" + "</p><p>".join([text * 3] * 4) + "</p>"
    assert main_text.main_text(f"<form id=page><div>{whole}</div></form>").count(text) == 12


def test_forms_sidebars_and_comments_go_however_long_they_are():
    text = "Water boils at a lower temperature on high mountains."
    for other in ("<form><p>{}</p></form>", "<div class=sidebar><p>{}</p><p>{}</p></div>", "<div id=comments><article><p>{}</p></article><article><p>{}</p></article></div>", "<div class='cookie-notice'><p>{}</p></div>"):
        other = other.replace("{}", "We send you more of this every week if you tell us where you live. " * 4)
        assert main_text.main_text(f"<body><article><h1>Heat</h1><p>{text * 6}</p>{other}<p>{text * 6}</p></article></body>") == f"Heat\n\n{text * 6}\n\n{text * 6}"


def test_minimum_cut_has_the_lowest_price():
    rng = np.random.default_rng(0)
    for _ in range(50):
        leaning, edges = list(rng.normal(size=6)), [(a, b, float(rng.random())) for a in range(6) for b in range(a)]

        def price(kept):
            return sum(abs(x) for x, k in zip(leaning, kept) if k != (x > 0)) + sum(w for a, b, w in edges if kept[a] != kept[b])

        least = min(price([bool(m >> k & 1) for k in range(6)]) for m in range(64))
        assert abs(price(main_text.minimum_cut(leaning, edges)) - least) < 1e-6


def test_longest_rule_judges_a_url(spark):
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/f")]
    urls = {
        "http://example.com/en/1?x=/": "example.com/en/", "https://a.EXAMPLE.com/en/": "example.com/en/", "http://www.example.com/en/x#y": "www.example.com/en/",
        "http://example.com/en": "com/", "http://com": None, "http://notexample.com/en/": "com/", "http://b.net/fr/1": "net/f", "b.net/fr": None, None: None, "": None,
    }
    rows = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    found = url_filter.judge_urls(rows, rules).select("row.url", "rule", "verdict").collect()
    assert {r.url: r.rule for r in found} == urls
    assert {r.verdict for r in found if r.rule in (None, "com/")} == {"allow"}


def _vectors(spark, extra=()):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 16))
    rows = [(i, (centres[i % 5] + rng.normal(size=16) * 0.3 * (i % 4)).astype("f4").tolist()) for i in range(300)]
    rows += [(1000 + i, list(rows[0][1])) for i in range(30)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [float("inf")] * 16), (2005, [1.0]), (None, rows[1][1])]
    return rows, odd, spark.createDataFrame(rows + odd + list(extra), "vec_id bigint, embedding array<float>")


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 50)
    rows, odd, table = _vectors(spark)
    ids, x = np.array([i for i, _ in rows] + [1 << 40]), np.array([v for _, v in rows] + [rows[1][1]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    least = ids.copy()
    for _ in ids:
        least = np.array([least[line].min() for line in linked])
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.link_vectors(table).collect()}
    assert all(found[i] == (line.sum() - 1, low) for i, line, low in zip(ids[:-1].tolist(), linked, least.tolist()))
    assert all(found[i] == (0, i) for i, _ in odd[:-1]) and len(found) == 337


def test_neighbours_match_a_full_search(spark):
    rows, _, table = _vectors(spark)
    table = table.where("vec_id is not null")
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, curves=2, window=8, complete=True).orderBy("query_id", "rank").collect()
    for q in ids[ids % 20 == 0]:
        scores = (x * x[ids == q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        assert [r.vec_id for r in found if r.query_id == q] == ids[order].tolist()
    assert vector_search.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_curves_find_most_neighbours_in_several_windows(spark):
    x = np.random.default_rng(3).normal(size=(3000, 32)).astype("f4")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10, window=256).collect()
    right = 0
    for q in range(0, 3000, 50):
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        right += len(set(np.argsort(-scores)[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 600 and right > 0.9 * 600


def test_vectors_of_each_length_are_compared(spark):
    rows = [(i, [1.0, float(i), 0.5]) for i in range(6)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [2.0, -1.0]), (0, [3.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    links = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.link_vectors(table, 0.999).collect()}
    assert links[10] == links[11] == (1, 10) and links[12] == (0, 12)
    found = vector_search.nearest_neighbours(table, F.col("vec_id").isin(0, 10), k=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (10, 1, 0), (10, 2, 11)]


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = vector_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
