"""Whitening, clustering and page texts against plain versions over the same rows."""

import hashlib
import html
import itertools
import math
import re

import numpy as np
import pytest

from watchstar.llm import clustering, html_text, jobs, whitening

NAN, ENDLESS = float("nan"), float("inf")


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, 1.5) for k, v in rows], "vec_id bigint, embedding array<float>, x double")


def random_rows(size, count, seed=1, groups=3):
    rng = np.random.default_rng(seed)
    places = rng.normal(0, 2, (groups, size))
    return [(k, (places[k % groups] + rng.normal(0, 0.3, size)).astype(np.float32).tolist()) for k in range(count)]


def whole(rows, scale):
    return [(k, [math.floor(float(c) * scale) for c in v]) for k, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]


@pytest.mark.parametrize("spectrum", [
    np.geomspace(1, 1e-6, 30), np.ones(20), np.r_[np.full(18, 3.0), np.zeros(12)], np.r_[5, np.full(40, 1.0)], 1 + 1e-10 * np.arange(25), np.ones(1),
])
def test_strongest_components_of_known_spectra(spectrum):
    axes, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum), len(spectrum))))
    covariance = axes * spectrum @ axes.T
    covariance = (covariance + covariance.T) / 2
    values, found = whitening.strongest(covariance, 16)
    expected = np.sort(spectrum[spectrum > 0])[::-1][:16]
    assert len(values) == len(expected) and np.abs(values - expected).max() < 1e-12 * spectrum.max()
    assert np.abs(found.T @ found - np.eye(len(values))).max() < 1e-12
    assert np.abs(covariance @ found - found * values).max() < 1e-11 * spectrum.max()
    assert whitening.above(covariance, 0.5) == (spectrum > 0.5).sum()


def test_whitening_matches_a_plain_eigendecomposition(spark):
    rows = random_rows(24, 300)
    rows += [(1000 + k, rows[7][1]) for k in range(200)] + [(7, rows[7][1]), (None, rows[8][1]), (2000, None), (2001, [NAN] * 24), (2002, [ENDLESS] * 24), (2003, [None] * 24)]
    got = whitening.whiten(vectors(spark, rows)).toPandas()
    used = whole(rows, 64)
    fit_list = np.array(sorted({tuple(x) for _, x in used}), float)
    values, axes = np.linalg.eigh(np.cov(fit_list.T, bias=True))
    assert len(got) == 16 * len(used) and set(got["n"]) == {len(fit_list)} and got["identity_error"].max() < 1e-10
    own = got[got["vec_id"] == 7].iloc[:16]
    assert own["component"].tolist() == list(range(1, 17))
    x = np.array(dict(used)[7], float)
    expected = (x - fit_list.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs(own["whitened"]), np.abs(expected), atol=1e-9)
    assert np.allclose(own["explained"], values[::-1][:16] / values.sum())
    sums, n = fit_list.astype(int).sum(axis=0), len(fit_list)
    assert set(own["deviation"]) == {sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))}
    assert got["vec_id"].isna().sum() == 16


def test_whitening_without_spread(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(vectors(spark, rows)).count() == 0
    got = whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [2.0, 2.0])])).collect()
    assert [(r["component"], round(abs(r["whitened"]), 9), round(r["explained"], 9)) for r in got] == [(1, 1.0, 1.0)] * 2


def plain_clusters(rows, clusters, rounds, seed):
    order = sorted(range(len(rows)), key=lambda k: (hashlib.sha256(f"{seed}:{'' if rows[k][0] is None else rows[k][0]}".encode()).hexdigest(), rows[k][1]))
    centroids = [list(rows[k][1]) for k in order[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        held = {}
        for _, x in rows:
            held.setdefault(nearest(x)[1], []).append(x)
        for k, own in held.items():
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    found = [(vec_id, *nearest(x)[::-1]) for vec_id, x in rows]
    inertia = {k: sum(d for _, c, d in found if c == k) for _, k, _ in found}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(vec_id, k, d, inertia[k], sum(inertia.values()), digest[k]) for vec_id, k, d in found]


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_clusters_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_VECTORS", 16)
    rows = random_rows(12, 400, groups=6)
    rows += [(900 + k, rows[5][1]) for k in range(200)] + [rows[5], (None, rows[9][1]), (990, None), (991, [NAN] * 12), (992, [1.0] * 11), (993, [None] * 12), (994, [])]
    got = clustering.cluster(vectors(spark, rows), dimensions=12, clusters=6, rounds=4)
    assert ordered(got.collect()) == ordered(plain_clusters([r for r in whole(rows, 1024) if len(r[1]) == 12], 6, 4, 3))


def test_clusters_of_few_large_or_no_vectors(spark):
    for rows in ([], [(1, None)], [(5, [1.0, 2.0])], [(k, [3.0, -1.0]) for k in range(4)], [(k, [9e4 * k, -9e4]) for k in range(-1, 2)]):
        got = clustering.cluster(vectors(spark, rows), dimensions=2, clusters=3, rounds=2)
        assert ordered(got.collect()) == ordered(plain_clusters(whole(rows, 1024), 3, 2, 3) if rows and rows[0][1] else [])


def test_zones_leave_out_only_centroids_that_cannot_win():
    rng = np.random.default_rng(4)
    left_out = 0
    for _ in range(200):
        x, centroids = rng.integers(-50, 50, 3) + rng.integers(-9, 9, (20, 3)), rng.integers(-60, 60, (7, 3))
        near = clustering.candidates(x.min(axis=0), x.max(axis=0), centroids)
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        assert set(distance.argmin(axis=1)) <= set(near)
        left_out += len(centroids) - len(near)
    assert left_out > 400


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    place = clustering.along_curve(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def plain_article(page):
    article = page[page.index("<article>") + 9 : page.index("</article>")]
    blocks = (re.sub("</?b>", "", part).replace("<br>", " ") for part in re.split("</?(?:p|h1)>", article))
    return "\n\n".join(text for text in (" ".join(html.unescape(block).split()) for block in blocks) if text)


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_articles_of_all_pages(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    got = jobs.article_texts(spark, folder).collect()
    assert ordered(got) == ordered((p["page_id"], p["url"], text := plain_article(p["html"]) if p["html"] else "", len(text)) for p in pages)


LONG = "many words stand here " * 20

# Pages and their texts, all made up for this test.
PAGES = {
    "<article>One.</article>": "One.",
    "<main>a<p>b &lt;i&gt; &amp c&nbsp; d<br>e</main> after": "a\n\nb <i> & c d e",
    "<header>Site</header><article><header><h1>T</h1></header><p>x<aside>side</aside><p>y<footer>f</footer></article>": "T\n\nx\n\ny",
    "<article><p>in<p class='ad'>buy<p>more<div id=comments><article>no</article><div>no</div></div>end</article><p>out": "in\n\nmore\n\nend",
    "<form><p>menu</p><article>kept<ul><li>a<li class=share>b<li>c</ul></article></form>": "kept\n\na\n\nc",
    f"<div><a href=x>Home page</a></div><div>Top</div><h1>Title</h1><div>{LONG}</div><p>Short.</p><form><p>a<p>b<p>c</form><p>Stray.": f"Title\n\n{LONG.strip()}\n\nShort.",
    "<script>if (a < b) '</p>'</script><style>p{}</style><!-- <p>no --><p title='a > b'>yes <b>bold</i> &#233;": "yes bold é",
    "<p hidden>no<p style='display: none'>no<p>yes": "yes",
    "only words": "only words", "a < b": "a < b", "<p": "", "<script>x": "", "   ": "", "": "", None: "",
}


def test_odd_pages(spark):
    rows = [(k, page, "x", "y") for k, page in enumerate(PAGES)] + [(None, "<p>z", None, None)] * 2 + [(99, f"<article>{'<p>word' * 50_000}</article>", "x", "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string, url string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, ["page_id"]).collect()}
    assert got == {**dict(enumerate(PAGES.values())), None: "z", 99: "\n\n".join(["word"] * 50_000)}
    assert html_text.extract_text(pages, ["url"]).count() == len(rows) and html_text.extract_text(pages.limit(0), ["page_id"]).count() == 0
