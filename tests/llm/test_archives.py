"""ARC parsing and WARC files, with made-up records."""

from pyspark.sql import functions as F

from ledgerline.llm.archives import arc_records, convert_arc, digest, read_warc, warc_records, with_revisit_sizes, with_revisits, write_warc


def block(version, fields, *records):
    head = f"{version} 0 Made-up\n{fields}\n".encode()
    return b"".join([b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(head), head, b"\n", *records])


ONE = block("1", "URL IP-address Archive-date Content-type Archive-length", b"http://a/ b 192.0.2.1 20010203040506 text/html 5\na\nb\n\n\n", b"http://c/ 192.0.2.1 20010203 text/html 0\n\n")
TWO = block("2", "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", b"http://d/ 192.0.2.1 20010203040506 text/html 200 - - 9 a.arc 25\nHTTP/1.1 200 OK\r\nA: b\r\n\r\n\n")


def test_lines_of_both_versions():
    assert [(f["URL"], body) for _, f, body in arc_records(ONE)] == [("http://a/ b", b"a\nb\n\n"), ("http://c/", b"")]
    assert [f["Result-code"] for _, f, _ in arc_records(TWO)] == ["200"]


def test_round_trip_with_revisits(spark, tmp_path):
    files = spark.createDataFrame([("1.arc", ONE), ("2.arc", TWO), ("3.arc", None), ("4.arc", b"")], "path string, content binary")
    records = convert_arc(files)
    assert {r.date for r in records.collect()} == {"2001-02-03T04:05:06Z", "2001-02-03T00:00:00Z"}
    write_warc(with_revisits(records, F.col("uri")), f"{tmp_path}/warc", file_records=1)
    got = {r.uri: r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert got["http://c/"].record_type == "response" and got["http://d/"].record_type == "revisit"
    assert got["http://d/"].refers_to == got["http://c/"].record_id and got["http://d/"].payload_digest == digest(b"")
    write_warc(with_revisits(records, F.col("uri"), least_bytes=1), f"{tmp_path}/all")
    assert {r.record_type for r in read_warc(spark, f"{tmp_path}/all").collect()} == {"response"}


def test_payloads_and_types_after_the_round_trip(spark, tmp_path):
    line = lambda uri, kind, content: f"{uri} 192.0.2.1 20010203040506 {kind} {len(content)}\n".encode() + content + b"\n"
    old = b"HTTP/1.0 200 OK\nContent-Type: text/html\n\n"
    sent = {
        "dns:a.example": ("text/dns", b"20010203\na.example. 300 IN A 192.0.2.1\n", b""), "ftp://a/file": ("text/plain", b"one\r\n\r\ntwo\r\n\r\nthree", b""),
        "http://a/": ("text/html", b"first\n\npage", old), "http://b/": ("text/html", b"second\r\n\r\npage", old), "http://c/": ("no-type", b"bare\r\n\r\npage", b""),
    }
    content = block("1", "URL IP-address Archive-date Content-type Archive-length", *(line(uri, kind, header + payload) for uri, (kind, payload, header) in sent.items()))
    records = convert_arc(spark.createDataFrame([("1.arc", content)], "path string, content binary"))
    write_warc(with_revisits(records, F.col("uri")), f"{tmp_path}/warc")
    got = read_warc(spark, f"{tmp_path}/warc").collect()
    assert {r.uri: bytes(r.payload) for r in got} == {uri: payload for uri, (_, payload, _) in sent.items()}
    assert {r.uri: r.record_type for r in got} == {uri: "response" if uri.startswith("http") else "resource" for uri in sent}
    files = spark.read.format("binaryFile").load(f"{tmp_path}/warc").collect()
    kinds = {f["warc-target-uri"]: f["content-type"] for r in files for f, _ in warc_records(r.content)}
    http = "application/http; msgtype=response"
    assert kinds == {"dns:a.example": "text/dns", "ftp://a/file": "text/plain", "http://a/": http, "http://b/": http, "http://c/": "application/octet-stream"}


def test_revisit_sizes_come_from_the_record_they_refer_to(spark, tmp_path):
    page = b"page"
    headers = {f"http://{i}/": b"HTTP/1.0 200 OK\r\n" + stated + b"\r\n" for i, stated in enumerate([b"Content-Length: 4\r\n", b"", b"Content-Length: 999\r\n", b"Content-Length: 4, 4\r\n", b"Content-Length:\r\n"])}
    lines = [f"{uri} 192.0.2.1 20010203040506 text/html {len(h) + 4}\n".encode() + h + page + b"\n" for uri, h in headers.items()]
    content = block("1", "URL IP-address Archive-date Content-type Archive-length", *lines)
    records = with_revisits(convert_arc(spark.createDataFrame([("1.arc", content)], "path string, content binary")), F.col("uri"))
    write_warc(records, f"{tmp_path}/warc")
    got = with_revisit_sizes(read_warc(spark, f"{tmp_path}/warc").drop("payload")).collect()
    assert sorted(r.record_type for r in got) == ["response"] + ["revisit"] * 4
    assert {(r.payload_bytes, r.payload_digest) for r in got} == {(4, digest(page))}
    write_warc(records.where("record_type = 'revisit'"), f"{tmp_path}/alone")
    assert {r.uri: r.payload_bytes for r in with_revisit_sizes(read_warc(spark, f"{tmp_path}/alone").drop("payload")).collect()} == {"http://1/": None, "http://2/": 999, "http://3/": None, "http://4/": None}
