import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabledeps.llm import nearest_vectors, page_text, payload_archive


def page(body):
    return f"<html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    "body, text",
    [
        ("<nav>menu</nav><article><h1>A &amp;  b</h1><p>one<br>two <b>th</b>ree</article><footer>end</footer>", "A & b one two three"),
        ("<article><p>kept<div class='comments'><p>first!</p></div><form>mail</form></article>", "kept"),
        ("<main><header>top</header><article><header><h2>In</h2></header>x</article></main>", "In x"),
        ("<header>site</header><div id=sidebar>links</div><div class='adventure loads'>story</div>", "story"),
        ("<div>cut &lt;off&gt; <!-- never closed", "cut <off>"),
        ("</p></div>stray<script>if (a < b) {}</script> ends", "stray ends"),
    ],
)
def test_main_text_of_a_page(body, text):
    assert page_text.read_page(page(body))[0] == text


def test_elements_repeated_on_a_site_are_deleted(spark):
    repeated = "<div><p>Read our rules.</p></div>"
    rows = [(i, "http://a.test/x", page(f"{repeated}<div>story {i}</div>")) for i in range(12)]
    rows += [(20, "http://b.test/", page(repeated)), (21, None, None), (22, "odd", ""), (None, "http://a.test/", page("<p>null id</p>"))]
    pages = spark.createDataFrame([(*r, "h", 0) for r in rows], "page_id long, url string, html string, host string, template int")
    want = {(i, f"story {i}") for i in range(12)} | {(20, "Read our rules."), (21, ""), (22, ""), (None, "null id")}
    assert {(r["page_id"], r["text"]) for r in page_text.main_text(pages).collect()} == want
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    bodies = ["<div id=page><article><p>marked</p></article></div>", "<div><p>plain</p></div>"]
    pages = spark.createDataFrame([(i, "http://a.test/x", page(bodies[i % 2])) for i in range(40)], "page_id long, url string, html string")
    assert {(r["page_id"] % 2, r["text"]) for r in page_text.main_text(pages).collect()} == {(0, "marked"), (1, "plain")}


def test_element_around_the_article_stays():
    body = "<form><article>story</article></form>"
    assert page_text.read_page(page(body), frozenset(page_text.read_page(page(body))[1]))[0] == "story"
    assert page_text.read_page(page("<article>story</article><aside><article>teaser</article></aside>"))[0] == "story"


@pytest.mark.parametrize("name", ["has-sidebar", "post comments-open", "no-nav wide", "sidebar"])
def test_layout_classes_do_not_delete_the_article(name):
    assert page_text.read_page(page(f"<div class='{name}'><article>story</article></div>"))[0] == "story"
    assert page_text.read_page(page(f"<article class='{name}'>story</article>"))[0] == "story"
    assert page_text.read_page(page(f"<div class='{name}'>story</div>"))[0] == ("" if name == "sidebar" else "story")


def test_templates_too_large_to_broadcast_give_the_same_text(spark, data_dir, monkeypatch):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    want = sorted(map(tuple, page_text.main_text(pages).collect()))
    monkeypatch.setattr(page_text, "BROADCAST_ELEMENTS", -1)
    assert sorted(map(tuple, page_text.main_text(pages).collect())) == want


def test_archive_returns_every_record_byte_for_byte(spark, scratch):
    large = "ü" * 600
    rows = [(1, "http://a.test", large), (2, "http://b.test\r\nX: y", large), (3, None, large), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", large)]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, size int")
    payloads = pages.select(F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    payload_archive.write_archive(payload_archive.page_records(pages), payloads, f"{scratch}/archive")
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    back = payload_archive.read_archive(spark, f"{scratch}/archive")
    field = payload_archive.header_field
    got = {
        r["id"]: (r["kind"], r["of"], bytes(r["payload"]), bytes(r["record"]))
        for r in back.select(
            field("WARC-Record-ID").alias("id"), field("WARC-Type").alias("kind"), field("WARC-Refers-To").alias("of"),
            "payload", payload_archive.record_bytes().alias("record"),
        ).collect()
    }
    assert len(got) == len(rows)
    for i, url, html in rows:
        kind, of, payload, record = got[f"<urn:page:{'' if i is None else i}>"]
        revisit = i in (1, 2, None)
        assert payload == (html or "").encode() and (kind, of) == (("revisit", "<urn:page:3>") if revisit else ("response", ""))
        header, _, content = record.partition(b"\r\n\r\n")
        assert content == (b"" if revisit else payload) + b"\r\n\r\n"
        assert f"sha1:{hashlib.sha1(payload).hexdigest()}".encode() in header
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", header)
        assert (b"\r\nContent-Type: text/html" in header) != revisit
        assert f"Content-Length: {0 if revisit else len(payload)}".encode() in header


def test_damaged_payloads_are_refused(spark, scratch):
    spark.createDataFrame([("0" * 64, bytearray(b"x"))], "digest string, payload binary").write.parquet(f"{scratch}/payloads")
    spark.createDataFrame([(bytearray(b"h"), "0" * 64)], "header binary, digest string").write.parquet(f"{scratch}/records")
    with pytest.raises(Exception, match="damaged payload"):
        payload_archive.read_archive(spark, scratch).collect()


def nearest(rows, query, k=5):
    unit = {i: np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float)) for i, v in rows}
    scores = sorted((-float(unit[query] @ v), i) for i, v in unit.items() if i != query)
    return [i for _, i in scores[:k]]


def test_recall_against_all_vectors(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    found = nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect()
    queries = [q for q, _ in rows if q % 50 == 0]
    hits = sum(len(set(nearest(rows, q)) & {r["vec_id"] for r in found if r["query_id"] == q}) for q in queries)
    assert hits / (5 * len(queries)) >= 0.9


def test_query_in_a_small_isolated_list_finds_all_its_neighbours(spark, monkeypatch):
    graph = nearest_vectors.CentroidGraph(np.eye(2, dtype=np.float32), np.array([[0, 1], [1, 0]]))
    monkeypatch.setattr(nearest_vectors, "fit_centroids", lambda *_: graph)
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.001]), *((i, [i / 100, 1.0]) for i in range(3, 20))]
    out = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1)
    assert [r["vec_id"] for r in out.orderBy("rank").collect()] == [2, 19, 18, 17, 16]


def test_vectors_without_direction_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(1, 9)] + [(10, [0.0, 1.0]), (11, [2.0, 2.0])]
    odd = [(20, None), (21, [0.0, 0.0]), (22, [nan, 1.0]), (23, [inf, 1.0]), (24, [None, 1.0]), (25, [1.0]), (26, []), (None, [1.0, 0.0]), (1, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<float>, list int, id int")
    out = nearest_vectors.nearest_vectors(table, F.col("vec_id").isin(1, 10, 20), k=3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in out] == [(1, 1, 2), (1, 2, 3), (1, 3, 4), (10, 1, 11), (10, 2, 1), (10, 3, 2)]
    assert nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors.nearest_vectors(table.where("vec_id = 10"), F.lit(True)).count() == 0
