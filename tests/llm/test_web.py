"""Main text of pages, and WARC archives with damage."""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
import pytest

from shelfmark.llm.html_text import extract_text, main_text, train
from shelfmark.llm.warc import read_archives, salvage, write_archives, write_record


@pytest.fixture(scope="module")
def weights():
    return train()


@pytest.mark.parametrize("around", ["nav", "footer", "aside", "form", "div class='ad'", "div class='sidebar'",
                                    "div class='cookie-notice'", "div id='comments'"])
def test_surroundings_are_left_out(weights, around):
    tag = around.split()[0]
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><{around}>Some other words here.</{tag}>"
            f"<article><h1>Head &amp; line</h1><p>One\n  two&nbsp;<b>three<br>four<p>Five.</article>"
            f"<{around}><p>More of these words.</p></{tag}><script>var x = '<p>no</p>';</script></body>")
    assert main_text(page, weights) == "Head & line\nOne two three four\nFive."


@pytest.mark.parametrize("part", [
    "<div><p>Two</p></div>", "<div>Two</div>", "<div class='qz-7'><p>Two</p></div>", "<center>Two</center>", "<div>" * 9 + "Two" + "</div>" * 9,
    "<p><a href=/x>Two</a></p>", "<ul><li><a href=/x>Two</a></li></ul>", "<div class='row'><div class='col'><p>Two</p></div></div>",
    "<table><tr><td>Two</td></tr></table>", "<details><summary>Two</summary></details>", "<figure><figcaption>Two</figcaption></figure>",
    "<p><math><mi>Two</mi><annotation>no</annotation></math></p>", "<section><div><span>Two</span></div></section>", "<address>Two</address>"])
@pytest.mark.parametrize("container", ["article", "main", "div class='post-content'"])
def test_neutral_elements_of_an_article_are_kept(weights, part, container):
    tag = container.split()[0]
    page = (f"<body><nav><div>{part}</div></nav><{container}><h1>One</h1>{part}<p>Three words follow.</p>{part}</{tag}>"
            f"<aside>{part}</aside><div class='sidebar'>{part}</div><footer>{part}</footer></body>")
    assert main_text(page, weights) == "One\nTwo\nThree words follow.\nTwo"


def test_odd_pages(spark, weights):
    pages = [(1, None, "old"), (2, "", "old"), (3, "<article><p>a < b</p><p", "old"), (4, "<article>" + "<p>x</p>" * 20_000, None),
             (4, "<!-- <article><p>no</p></article>", "old"), (5, "<div>" * 3000 + "deep", "old")]
    got = extract_text(spark.createDataFrame(pages, "page_id long, html string, text string"), weights=weights)
    texts = [r.text for r in got.orderBy("page_id", "html").collect()]
    assert got.columns == ["page_id", "html", "text"] and texts[:3] == ["", "", "a < b"]
    assert sorted(texts[3:5], key=len) == ["", "\n".join("x" * 20_000)]
    assert extract_text(got.limit(0), weights=weights).count() == 0


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta name=a><body><article><p>One</p><p>Two</p></article>",
    "<article><p>One</p><svg width='1'/><p>Two</p><svg><text>no</text></svg></article>",
    "<article><p>One</p><iframe src='a'/><p>Two</p><iframe src='b'>no</iframe></article>",
    "<article><p>One</p><iframe src=a/>no</iframe><p>Two</p></article>",
    "<article><p>One</p><iframe src='a'><p>Two</p></article>",
    "<article><p>One</p><script src='a'/><p>Two</p><script>let no = 1",
    "<article><p>One</p><datalist><option>no<option>no</datalist><p>Two</p><select><option>no</option></select></article>",
])
def test_elements_without_an_end_tag_hide_no_text(weights, page):
    assert main_text(page, weights) == "One\nTwo"


def test_many_elements_without_an_end_tag_take_one_search(weights):
    assert main_text("<article>" + "<iframe><p>x</p>" * 20_000, weights) == "\n".join("x" * 20_000)


def records():
    # Invented payloads.
    return [write_record(str(i), f"http://a.example/{i}", f"<p>page {i}</p>".encode() * 50, None, "2024-01-01T00:00:00Z")
            for i in range(6)]


def read(data: bytes) -> tuple[list[str], list[tuple[int, int]]]:
    rows = list(salvage(pa.PythonFile(io.BytesIO(data), mode="r")))
    return [r["record_id"] for r in rows if not r["problem"]], [(r["start"], r["stop"]) for r in rows if r["problem"]]


def test_reader_goes_on_after_damage_and_reports_the_gap():
    parts = records()
    starts = [sum(map(len, parts[:i])) for i in range(7)]
    assert read(b"".join(parts)) == (list("012345"), [])
    broken = bytearray(b"".join(parts))
    broken[starts[2] + len(parts[2]) // 2] ^= 0xFF  # deliberately corrupted for the test
    assert read(bytes(broken)) == (list("01345"), [(starts[2], starts[3])])
    cut = b"".join(parts[:2]) + parts[2][:40] + b"junk" + b"".join(parts[3:])[:-9]
    ids, gaps = read(cut)
    assert ids == list("0134") and len(gaps) == 2 and gaps[1][1] == len(cut)


def test_uncompressed_archives_are_salvaged_too():
    parts = [gzip.decompress(p) for p in records()]
    wrong = parts[3].replace(b"page 3", b"page X", 1)  # deliberately corrupted: the digest no longer fits
    ids, gaps = read(b"".join(parts[:3]) + wrong + b"noise" + b"".join(parts[4:]))
    assert ids == list("01245") and gaps[0][0] == sum(map(len, parts[:3]))


def test_archives_compressed_as_a_whole_keep_their_records():
    parts = [gzip.decompress(p) for p in records()]
    whole = gzip.compress(b"".join(parts))
    assert read(whole) == (list("012345"), [])
    parts[3] = parts[3].replace(b"page 3", b"page X", 1)  # deliberately corrupted: the digest no longer fits
    ids, gaps = read(gzip.compress(b"".join(parts)) + whole)
    assert ids == [*"01245", *"012345"] and len(gaps) == 1


def test_absurd_lengths_are_damage():
    parts = [gzip.decompress(p) for p in records()]
    size = str(len(parts[1].partition(b"\r\n\r\n")[2]) - 4).encode()
    for length in (b"9" * 5000, b"9" * 18, b"-1", "²".encode()):  # deliberately corrupted for the test
        parts[1] = parts[1].replace(b"Content-Length: " + size, b"Content-Length: " + length, 1)
        size = length
        assert read(b"".join(parts))[0] == list("02345")
        assert read(b"".join(map(gzip.compress, parts)))[0] == list("02345")
        assert read(gzip.compress(b"".join(parts)))[0] == list("02345")


def test_a_damaged_page_that_quotes_a_record_gives_none():
    parts = [gzip.decompress(p) for p in records()]
    quoting = gzip.decompress(write_record("9", "u", b"<pre>\r\n\r\n" + parts[4] + b"</pre> end", None, "2024-01-01T00:00:00Z"))
    for wrong in (quoting.replace(b" end", b" END"), b"X" + quoting[1:]):  # deliberately corrupted for the test
        for data in (parts[0] + wrong + parts[1], gzip.compress(parts[0] + wrong + parts[1])):
            ids, gaps = read(data)
            assert ids == ["0", "1"] and len(gaps) == 1


def test_a_record_after_a_cut_or_noise_is_found():
    parts = [gzip.decompress(p) for p in records()]
    for before in (b"noise", parts[1][:30], parts[1][:-200]):
        assert read(before + parts[0] + parts[2])[0] == ["0", "2"]


def test_headers_may_be_long():
    long = gzip.decompress(write_record("7", "http://a.example/" + "x" * 200_000, b"page", None, "2024-01-01T00:00:00Z"))
    assert read(long + gzip.decompress(records()[0])) == (["7", "0"], [])


def test_pages_survive_archives_and_copies_become_revisits(spark):
    long = "é" * 60
    pages = [(5, "u", long, 1), (3, None, long, 1), (9, "a b\r\nX: y", long, 1), (4, "u", "short", 1), (6, "u", "short", 1),
             (7, "u", None, 1), (8, "u", "x" * 3_000_000, 1)]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, first int"), archive_bytes=500)
    got = {int(r.record_id): r for r in read_archives(archives).collect()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: "3", 9: "3"}
    assert all(got[i].payload_bytes == len((t or "").encode()) for i, _, t, _ in pages)
    assert bytes(got[3].payload).decode() == long and got[5].payload is None and got[8].payload_bytes == 3_000_000
    assert write_archives(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
