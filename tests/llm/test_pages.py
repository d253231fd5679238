import base64
import hashlib
import random
import time

import pytest

from starhouse.llm import html_text, warc
from starhouse.llm.jobs import page_archive, page_main_text

PAGES = [
    ("<nav><a href='/'>Home</a></nav><article><h1>Fish &amp; chips</h1><p>One<br>two\n three.</p><p>Four.</article>"
     "<footer>Imprint</footer>", "Fish & chips\nOne two three.\nFour."),
    ("<main><p>A <b>bold</b> word&#33;</p><script>if (a<b) document.write('</p>')</script><!-- <p>no</p> --></main>",
     "A bold word!"),
    ("<article><p>Text</p><div class='comments'><p>First!</p></div><form>Name</form><aside>More</aside></article>", "Text"),
    ("<article><p>a</p><div><p>b</p></div><p>c</p></article><div id='cookieNotice'><p>We use cookies here.</p></div>", "a\nb\nc"),
    ("", ""), (None, ""), ("<<>><p", ""),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_main_text(page, text):
    assert html_text.main_text(page, html_text.block_classifier()) == text


def test_every_page_has_a_row(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows = page_main_text(spark, small_dir).collect()
    assert {r.page_id for r in rows} == {r.page_id for r in pages.collect()}
    assert all(r.n_chars == len(r.text) > 0 for r in rows)


def test_loser_tree_merges_like_sorting():
    draw = random.Random(3)
    for n_runs in (0, 1, 2, 3, 7, 16):
        runs = [sorted((str(draw.randrange(9)), draw.randrange(5), draw.randrange(50)) for _ in range(draw.randrange(20)))
                for _ in range(n_runs)]
        assert list(warc.LoserTree(runs)) == sorted(row for run in runs for row in run)


def test_archive_round_trip(spark, tmp_path):
    # Made-up payloads, some of which imitate record boundaries.
    html = ["<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\n", "<p>é</p>", "x\n" * 50_000, "<p>é</p>"]
    urls = ["http://www.b.example/x?q=1", None, "http://a.example/", "https://b.example/x?q=1", "", "http://a.example/#top", "y\r\nz"]
    rows = [(i, url, page, 7) for i, (url, page) in enumerate(zip(urls, html))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    pages = pages.selectExpr("*", "timestamp_seconds(100 - page_id) captured_at")
    captures = warc.classify_captures(pages, str(tmp_path / "a"))
    separator = warc.write_archives(captures, str(tmp_path / "b"))
    read = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "b"), separator).collect()}
    assert {i: r.payload for i, r in read.items()} == {i: page or "" for i, page in enumerate(html)}
    for i, page in enumerate(html):
        same = [j for j, other in enumerate(html) if (other or "") == (page or "")]
        assert read[i].payload_digest == base64.b32encode(hashlib.sha1((page or "").encode()).digest()).decode()
        assert read[i].refers_to == (max(same) if i < max(same) else None)
        assert read[i].record_type == ("revisit" if i < max(same) else "response")
    index = warc.archive_pages(pages, str(tmp_path / "c")).collect()
    assert [(r.url_key, r.captured_at, r.page_id) for r in index] == sorted((r.url_key, r.captured_at, r.page_id) for r in index)
    assert len(index) == len(html)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_archive_of_a_whole_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    last = {}
    for page_id, html in sorted(pages.items()):
        last[html] = page_id
    for row in page_archive(spark, data_dir).collect():
        assert row.payload_bytes == len(pages[row.page_id].encode())
        assert row.refers_to == (last[pages[row.page_id]] if last[pages[row.page_id]] != row.page_id else None)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, captured_at timestamp")
    assert html_text.extract_main_text(pages).count() == 0
    assert warc.archive_pages(pages, str(tmp_path / "empty")).count() == 0


def test_markup_that_is_easy_to_misread():
    tree = html_text.block_classifier()
    long = "The ferry was late again because the harbour had frozen over in the night. "
    kept = long.strip()
    for page, text in [
        (f'<div class="layout has-sidebar"><article><p>{long}</p></article></div>', kept),
        (f'<div class="sidebar"><p>{long}</p></div><article><section id="discussion"><p>{long}</p></section></article>', kept),
        (f'<article><p class="social-history">{long}</p></article>', kept),
        (f'<article><p class="ad">Buy now<p>{long}<p>{long}</article>', f"{kept}\n{kept}"),
        (f'<article><p>{long}</p></article><section class="comments"><article class="comment"><p>{long}</p></article></section>', kept),
        (f'<article><div hidden><article><p>{long}</p></article></div><p>{long}</p></article>', kept),
        (long * 2, (long * 2).strip()),
    ]:
        assert html_text.main_text(page, tree) == text, page


def test_tree_looks_at_links():
    tree = html_text.block_classifier()
    words = "Forty people came to the meeting about the new road and most of them spoke against it."
    others = f"<p>{words}</p><p>{words}</p>"
    assert html_text.main_text(f"<div>{others}</div>", tree) == f"{words}\n{words}"
    assert html_text.main_text("<div>" + f'<p><a href="/x">{words}</a></p>' * 3 + "</div>", tree) == ""


def test_broken_pages_take_linear_time():
    tree = html_text.block_classifier()
    start = time.process_time()
    for piece in ("<a ", "<div>x", "</b><i>", "<p class=ad>", "<li>y"):
        html_text.main_text(piece * (500_000 // len(piece)), tree)
    assert time.process_time() - start < 30
