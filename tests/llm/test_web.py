import gzip
import hashlib
import base64
import time
import zlib

import pytest

from pyspark.sql import functions as F
from tidemark.llm import archives, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="wrap"><div class="post"><h2>Head &amp; line</h2><p>First   paragraph, with <b>bold</b> text,
and a stop.<p>Second one: it has, for sure, commas; and stops.<br>New line.</p><p>Short.</p>
<div class="comments"><p>A reader, who comments, at length, and with commas.</p></div></div>
<div class="sidebar"><p>Other, longer, things, to read.</p></div></div><!-- <p>x</p> --><footer>&copy; Us</footer></body></html>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "\n\n".join([
        "Head & line", "First paragraph, with bold text, and a stop.", "Second one: it has, for sure, commas; and stops. New line.", "Short."])


@pytest.mark.parametrize("page, text", [("", ""), ("<nav>Menu</nav>", ""), ("just text", "just text"), ("<p>cut <b>off", "cut off"), ("<p>a < b</p></div></p>", "a < b"), ("a < b", "a < b"), ("<p>a<script>b", "a"), ("<p>a<!-- b", "a"), ("<p>a<a href", "a")])
def test_odd_pages(page, text):
    assert main_text.main_text(page) == text


LONG = "A long paragraph, with commas, and stops. It goes on, as prose does, for a while; then it ends."


@pytest.mark.parametrize("page, text", [
    (f"<nav>Menu</nav><article><section><p>{LONG}</p></section><section><h2>Ingredients</h2><ul><li>Salt<li>Oil</ul></section></article>",
     [LONG, "Ingredients", "Salt", "Oil"]),
    (f"<main><h1>Title</h1><div class=body><p>{LONG}</p><p>{LONG}</p></div><table><tr><td>1<td>2</table></main><div>Away</div>",
     ["Title", LONG, LONG, "1", "2"]),
    (f"<div><h1>Title</h1><div class=body><p>{LONG}</p><div><p>{LONG}</p></div><p>End</p></div></div>", ["Title", LONG, LONG, "End"]),
])
def test_all_parts_of_an_article_stay(page, text):
    assert main_text.main_text(page) == "\n\n".join(text)


def test_only_whole_names_mark_furniture():
    kept = ['section id="related-work"', 'section id="social-impact"', 'h2 id="cookies"', 'div class="has-sidebar"', 'div data-role="menu"', "figure"]
    gone = ['div class="site-footer"', 'div class="x related-posts"', 'div id="comments"', 'div class="ad-300x250"', 'ul role="navigation"']
    parts = "".join(f"<{tag}>Part {n}</{tag.split()[0]}>" for n, tag in enumerate(kept + gone))
    found = main_text.main_text(f"<article><p>{LONG}</p>{parts}</article>")
    assert found.split("\n\n") == [LONG, *(f"Part {n}" for n in range(len(kept)))]


def test_furniture_inside_and_headings_outside_an_article():
    gone = ['div class="reader-comments"', 'ul class="user-comments-list"', 'div class="advertising"', 'p class="promo-text"', 'div class="alert"', 'div id="respond"']
    parts = "".join(f"<{tag}>Away, gone, and hidden.</{tag.split()[0]}>" for tag in gone)
    code = '<pre>x = 1 <span class="comment"># one</span></pre>'
    page = f'<div class="brand"><h1>Site name</h1></div><article><h1>Title</h1><p>{LONG}</p>{parts}{code}</article>'
    assert main_text.main_text(page) == f"Title\n\n{LONG}\n\nx = 1 # one"
    assert main_text.main_text(f'<div class="brand"><h1>Site name</h1></div><div><p>{LONG}</p><p>{LONG}</p></div>') == f"{LONG}\n\n{LONG}"


@pytest.mark.parametrize("part", ["<a", "<div>", "<div>text, ", "<b>x<i>", "</p>", "<x-y>a</z>", "<a \"", "<!-", "<script", "<td><p>", "<a href='>"])
def test_broken_markup_takes_time_in_proportion(part):
    begun = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - begun < 20


def arc(version: int, bodies: list[bytes]) -> bytes:
    fields, line = {
        1: ("URL IP-address Archive-date Content-type Archive-length", b"http://a.example/x y 1.2.3.4 20010203040506 text/html %d\n"),
        2: ("URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
            b"http://a.example/x y 1.2.3.4 20010203040506 text/html 200 - - 0 f.arc %d\n"),
    }[version]
    about = f"{version} 0 Test\n{fields}\n".encode()
    return b"filedesc://f.arc 0.0.0.0 20010203 text/plain %d\n" % len(about) + about + b"\n" + b"".join(line % len(b) + b + b"\n" for b in bodies)


def test_archives_round_trip(spark, scratch):
    head = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n"
    payloads = [b"<p>same</p>", b"line\r\n\r\nWARC/1.0\r\n\r\n", b"", b"<p>same</p>", b"\xff\xfe\x00bytes", b""]
    blocks = [head % n + p for n, p in enumerate(payloads)]
    files = [("one", arc(1, blocks[:3])), ("two", gzip.compress(arc(2, blocks[3:]) + b"damaged line\n"))]
    captures = archives.read_arc(spark.createDataFrame(files, "path string, content binary"))
    number = archives.http_field(F.col("http_head"), "X-Number").cast("int")
    archives.write_warc(archives.mark_revisits(captures, number), f"{scratch}/warc")
    rows = {r.n: r for r in archives.read_warc(spark, f"{scratch}/warc").withColumn("n", number).collect()}
    assert [rows[n].payload_digest for n in range(6)] == [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
    assert [rows[n].payload_bytes for n in range(6)] == [len(p) for p in payloads]
    assert [rows[n].record_type for n in range(6)] == ["response"] * 3 + ["revisit", "response", "revisit"]
    assert rows[3].refers_to_id == rows[0].record_id and rows[5].refers_to_id == rows[2].record_id
    assert bytes(rows[4].payload) == payloads[4] and rows[1].captured_at == "2001-02-03T04:05:06Z" and rows[1].target_uri == "http://a.example/x y"


def test_each_record_is_a_gzip_member(spark, scratch):
    files = [("a.arc", b"".join(b"http://x/%d 0.0.0.0 20240131120000 text/html 5\n\xff\x00\n%02d\n" % (n, n) for n in range(9)))]
    captures = archives.read_arc(spark.createDataFrame(files, "path string, content binary"))
    archives.write_warc(archives.mark_revisits(captures, F.col("target_uri")), f"{scratch}/warc")
    members = []
    for row in spark.read.format("binaryFile").load(f"{scratch}/warc").collect():
        rest = bytes(row.content)
        while rest:
            one = zlib.decompressobj(wbits=31)
            members.append(one.decompress(rest))
            rest = one.unused_data
    assert len(members) == 9 and all(m.startswith(b"WARC/1.1") and m.endswith(b"\r\n\r\n") for m in members)
    assert sorted(m[-9:-4] for m in members) == [b"\xff\x00\n%02d" % n for n in range(9)]
    large = bytes(1 << 24)
    assert gzip.decompress(archives.gzip_member(large) + b"\0") == large
    assert archives.read_arc(spark.createDataFrame([], "path string, content binary")).count() == 0
