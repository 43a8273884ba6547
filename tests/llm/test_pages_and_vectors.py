"""Archives, page texts and vector search on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest

from marketsignals.llm import neighbours, warc, wrappers


def test_archives_hold_what_was_written(spark):
    page = "<p>" + "é" * 200
    rows = [(7, "http://h/a b\n", page), (3, "http://h/2", page), (5, None, page), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r["record_id"]: r for r in warc.read_archive(spark, folder).collect()}
    assert len(found) == 6
    for name, _, html in rows:
        record = found[f"urn:page:{name}"]
        revisit = name in (5, 7)
        assert record["record_type"] == ("revisit" if revisit else "response")
        assert record["refers_to"] == ("urn:page:3" if revisit else None)
        assert bytes(record["payload"]) == (b"" if revisit else (html or "").encode())


@pytest.mark.parametrize("split", [900, 5000, 1 << 27])
def test_members_are_found_from_any_byte_range(spark, split):
    chance = random.Random(split)
    payloads = {}
    for i in range(60):
        data = chance.randbytes(chance.choice([0, 40, 6000]))
        # Random bytes do not shrink, so the magic stays visible inside the member.
        payloads[f"urn:page:{i}"] = data + (warc.MAGIC + data[:9]) * chance.choice([0, 1, 3])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "pages.warc"), "wb") as file:
        file.write(b"".join(warc.record(name, "u", data, None, "d") for name, data in payloads.items()))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        found = {r["record_id"]: bytes(r["payload"]) for r in warc.read_archive(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == payloads


@pytest.mark.parametrize("split", [300, 2000, 1 << 27])
def test_the_magic_near_the_start_of_a_member_hides_no_record(spark, split):
    payloads = {f"urn:page:{i}": b"page %d" % i for i in range(60)}
    members = [warc.record(name, "u", data, None, "d") for name, data in payloads.items()]
    # Bytes 4 to 7 of a gzip header are a time, which can be any number.
    members = [m[:4] + warc.MAGIC + m[7:] if i % 5 in (0, 2, 3) else m for i, m in enumerate(members)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "pages.warc"), "wb") as file:
        file.write(b"".join(members))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        found = [(r["record_id"], bytes(r["payload"])) for r in warc.read_archive(spark, folder).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(found) == sorted(payloads.items())


def test_main_text_of_articles_and_of_pages_without_one(spark):
    side = '<nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="ad">Buy</div>'
    rows = [
        (1, "http://a.org/1", f"<title>t</title>{side}<article><h1>A &amp; B</h1><p>one\n <b>two<br>x<p>three</article><footer>f</footer>"),
        (2, "http://a.org/2", f"{side}<article><h1>C</h1><p>four</p><div class='comments'><p>hey</p></div></article>"),
        *((10 + i, f"http://b.org/{i}", f"<div id=top>Join us</div><div id=body><p>text {i}</p></div>") for i in range(4)),
        (20, None, None),
        (21, "odd", "<script>1 < 2</script>plain <a title='>'>words</a><!-- no -->"),
        (22, "http://c.org", ""),
    ]
    found = wrappers.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts == {
        1: "A & B\none two x\nthree",
        2: "C\nfour",
        **{10 + i: f"text {i}" for i in range(4)},
        20: "",
        21: "plain words",
        22: "",
    }
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def texts_of(spark, *pages):
    """The main texts of pages, each of a host of its own unless it comes with a URL."""
    rows = [(i, *(page if isinstance(page, tuple) else (f"http://h{i}.org/", page))) for i, page in enumerate(pages)]
    found = wrappers.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_names_around_an_article_do_not_hide_it(spark):
    article = "<article><h1>A</h1><p>one</p></article>"
    assert texts_of(
        spark,
        f'<body class="no-sidebar">{article}',
        '<article class="comments-open"><div class="entry-header"><h1>A</h1></div><p>one</p></article>',
        f'<p>Hello</p><div class="search-result">{article}</div>',
        f'<p>Hello</p><div class="search">{article}</div>',
        f'<div class="related">{article}</div>',
        '<div class="with-sidebar"><p>A</p><p>one</p></div>',
        f'{article}<div class="comments-list"><article><p>hey</p></article></div>',
        '<p>A</p><p>one</p><div id="comments"><article><p>hey</p></article></div>',
        f'{article[:-10]}<div class="share-buttons">Send</div></article>',
    ) == ["A\none"] * 9


def test_text_that_one_page_has_is_not_taken_for_constant(spark):
    page = "<div id=top>Join us</div><div id=body><p>text {}</p>{}</div>"
    host = [("http://b.org/", page.format(i, "<blockquote>said</blockquote>" if i == 2 else "")) for i in range(4)]
    again = [("http://c.org/", "<h1>Title</h1><p>same</p><p>words</p>")] * 2
    assert texts_of(spark, "<h1>Title</h1><p>one</p><p>two</p>", *host, *again) == [
        "Title\none\ntwo",
        "text 0",
        "text 1",
        "text 2\nsaid",
        "text 3",
        *["Title\nsame\nwords"] * 2,
    ]


def test_only_the_inside_of_drawings_and_formulas_is_left_out():
    page = """<p>a<svg/>b<svg class="x" title="1 > 0" />c<math />d<svg width="1"><path d="M0"/><text>no</text></svg>e<p>f"""
    assert list(wrappers.blocks(page)) == [("p", "abcde"), ("p", "f")]


def test_wrappers_generalise_repeats_and_options():
    page = lambda *paths: wrappers.fold([(path, "", "x") for path in paths])
    both = wrappers.align(page("h1", "p", "p", "p"), page("h1", "note", "p"))
    assert [(item, kind) for item, kind, _ in both] == [("h1", ""), ("note", "?"), ("p", "+")]


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:400] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] + [1.0] * 15), (2150, [None] + [1.0] * 15), (None, [1.0] * 16)]
    odd += rows[:60]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    from pyspark.sql import functions as F

    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, shard_rows=400).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = total = 0
    for query in range(0, 1500, 50):
        scores = unit @ unit[query]
        best = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 12))) if i != query][:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _, _ in mine] == [1, 2, 3, 4, 5] and len({i for _, i, _ in mine}) == 5
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in mine)
        hits += len({i for _, i, _ in mine} & set(best))
        total += 5
    assert hits >= 0.9 * total
    assert {r["query_id"] for r in found} == set(range(0, 1500, 50))


def test_vectors_of_one_direction_hide_no_others(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16))
    vectors[:1000] = vectors[0] * rng.uniform(0.1, 10, size=(1000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, least_shards=2).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        best = np.sort(np.delete(unit @ unit[query], query))[::-1][:5]
        mine = sorted((r["score"] for r in found if r["query_id"] == query), reverse=True)
        hits += np.sum(np.abs(np.array(mine) - best) < 1e-9)
    assert hits >= 0.95 * 150


def test_loosely_written_pages_keep_their_text(spark):
    pages = {
        "<html><head><title>Site</title><body><p>One</p><p>two</p>": "One\ntwo",
        "<form id=page><header>Menu</header><article><p>One</p></article><form><p>Search</p></form></form>": "One",
        "<form id=page><nav>Menu</nav><div><h1>One</h1><p>two</p></div></form>": "One\ntwo",
        "<p data-a=it's>One isn't lost</p><p title='a>b' class=\"c'd>\">two</p>": "One isn't lost\ntwo",
        "<title>Site</title><p>One</p>": "One",
        "<head><title>Site</title>One<p>two</p>": "One\ntwo",
    }
    rows = [(i, f"http://host{i}.example/", page) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r["text"] for r in wrappers.page_texts(table).orderBy("page_id").collect()] == list(pages.values())


def test_the_wrapper_tells_main_text_where_no_tag_or_name_does(spark):
    # A made-up host of plain divs: menu and imprint stay the same, quotes and tables are on some pages only.
    chance, pages, expected = random.Random(9), [], []
    for i in range(12):
        parts = [f"Headline {i}", *(f"Paragraph {i}.{k} {chance.random()}" for k in range(chance.randint(1, 5)))]
        extra = [f"Said on {i}"] if i % 4 == 0 else []
        inside = f"<h2>{parts[0]}</h2>" + "".join(f"<p>{p}</p>" for p in parts[1:]) + "".join(f"<blockquote>{q}</blockquote>" for q in extra)
        pages.append(f"<body><div><ul><li>Start<li>News<li>About</ul></div><div><div>{inside}</div></div><div><div><i>All rights</i></div></div>")
        expected.append("\n".join([*parts, *extra]))
    rows = [(i, f"https://plain.example/{i}", page) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    assert [r["text"] for r in wrappers.page_texts(table).orderBy("page_id").collect()] == expected
