import time

from kilowatt.llm import warc

PAGE = """<html lang="en"><head><title>A &amp; B</title><script>var x = "<p>";</script></head>
<body><p>First&nbsp;line</p><!-- gone --><div>1 &lt; 2 <a href="/next?a=1&amp;b=2">next</a></div></body></html>"""


def test_records_refer_to_their_response(spark):
    rows = [("http://x.example/a", PAGE, "<urn:uuid:1>", "2024-01-01T00:00:00Z", "r"), (None, None, None, None, None), ("u", "", None, None, None), ("u", "", None, None, None)]
    table = spark.createDataFrame(rows, "url string, html string, id string, at string, record_type string")
    out = warc.derive_records(table, id_col="id", date_col="at").collect()
    assert len(out) == 2 * len(rows)
    text, fields = (next(r for r in out if r.record_type == kind and r.url == rows[0][0]) for kind in ("conversion", "metadata"))
    assert text.block == "A & B\nFirst line\n1 < 2 next"
    assert fields.block == "title: A & B\r\nlanguage: en\r\noutlink: http://x.example/next?a=1&b=2\r\n"
    for r in (text, fields):
        assert (r.refers_to, r.target_uri, r.date) == ("<urn:uuid:1>", rows[0][0], rows[0][3])
        assert r.payload_digest == warc.digest(PAGE.encode()) and r.block_digest == warc.digest(r.block.encode())
        assert "WARC-Refers-To: <urn:uuid:1>\r\n" in warc.record_header(r)
    assert warc.derive_records(table.limit(0)).count() == 0


def test_source_headers_are_carried_on(spark):
    headers = "HTTP/1.1 200 OK\r\nServer: made-up\r\nLast-Modified: Mon, 01 Jan 2024 00:00:00 GMT\r\n"
    table = spark.createDataFrame([("u", PAGE, headers), ("v", PAGE, None)], "url string, html string, head string")
    for row in warc.derive_records(table, headers_col="head").collect():
        assert row.source_headers == (headers if row.url == "u" else None)
        lines = warc.record_header(row).split("\r\n")
        assert ("WARC-Source-Server: made-up" in lines) == ("WARC-Source-Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT" in lines) == (row.url == "u")


def test_unclosed_tags_take_linear_time():
    for mark in ("<!--", "<script", "<script>", "<a ", "<a href=", '<a href="', "<title>", "<html ", "<p ", "<style></script>", "</title ", "<a href='>"):
        page = mark * (1_000_000 // len(mark))
        start = time.process_time()
        warc.plain_text(page)
        warc.page_metadata(page, "http://x.example/")
        assert time.process_time() - start < 3, mark


def test_hidden_parts_and_open_ends():
    assert warc.plain_text("a<!-- b --><SCRIPT x>c</script >d<style>e") == "a de"
    assert warc.plain_text("<!-- open <b>bold</b> 1 < 2 <i") == "bold 1 < 2 <i"
    assert warc.page_metadata("<title>open <a href=x>y</a>", None) == "outlink: x\r\n"
