import base64
import gzip
import hashlib

from rxlake.llm.web_archives import convert_archives, read_arc, read_archives, read_warc


def http(body):
    return b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + body


def version_1(records):
    about = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + b"\n"
    for uri, date, content in records:
        out += b"%s 1.2.3.4 %s text/html %d\n" % (uri, date, len(content)) + content + b"\n"
    return out


def version_2(records):
    about = (b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
             b"Archive-length\n")
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 t.arc %d\n" % len(about) + about + b"\n"
    for uri, date, content in records:
        out += b"%s 1.2.3.4 %s text/html 200 - - 7 t.arc %d\n" % (uri, date, len(content)) + content + b"\n"
    return out


SAME = b"<p>same\n\nhttp://x 1.1.1.1 20200101000000 text/html 5\n</p>"
OLD = [(b"http://a/1", b"20050101000000", http(SAME)), (b"http://a/2", b"20050102000000", http(b"")),
       (b"dns:a", b"20050103000000", b"a 1.2.3.4")]
NEW = [(b"http://b/1", b"20040101000000", http(SAME)), (b"http://b/2", b"20060102000000", http(b"")),
       (b"http://b/3", b"20060103000000", http("é".encode() * 9))]


def test_both_versions_are_read_by_their_declared_lengths():
    for make in (version_1, version_2):
        records = list(read_arc(make(OLD)))
        assert [(r.uri.encode(), r.date.encode(), bytes(r.content)) for r in records[1:]] == OLD
        assert [r.offset for r in read_arc(gzip.compress(make(OLD)))] == [r.offset for r in records]
    assert [r.cut_short for r in read_arc(version_1(OLD)[:-5])] == [False, False, False, True]
    assert list(read_arc(b"")) == [] and list(read_arc(b"no archive\n")) == []


def test_wrong_lengths_and_long_lines_do_not_stop_the_reader():
    # Made-up damage: a length that is too short, before a line of digits without an end.
    short = version_1(OLD).replace(b"text/html %d\n" % len(OLD[0][2]), b"text/html 3\n", 1)
    found = [r.uri for r in read_arc(short)]
    assert found[:2] == [r.uri for r in read_arc(version_1(OLD))][:2] and found[-1] == "dns:a"
    line = b"http://x 1.1.1.1 " + b"20200101000000 " * 200_000
    assert list(read_arc(line + b"x\n")) == [] and list(read_arc(b"7" * 3_000_000)) == []


def test_conversion_round_trip(spark, tmp_path):
    archives = spark.createDataFrame(
        [("x/old.arc", bytearray(version_1(OLD)), 1), ("x/new.arc", bytearray(version_2(NEW)), 2), ("x/none.arc", None, 3)],
        "path string, content binary, later int")
    folder = str(tmp_path / "warc")
    assert convert_archives(archives, folder).count() == 3
    rows = {r["uri"]: r for r in read_archives(spark, folder).collect()}
    assert {u: r["record_type"] for u, r in rows.items()} == {
        "http://a/1": "revisit", "http://a/2": "response", "dns:a": "resource",
        "http://b/1": "response", "http://b/2": "revisit", "http://b/3": "response"}
    for uri, date, content in OLD + NEW:
        r = rows[uri.decode()]
        body = content if uri == b"dns:a" else content.split(b"\r\n\r\n", 1)[1]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r["payload_bytes"] == len(body)
        assert r["payload"] == (None if r["record_type"] == "revisit" else body)
        assert r["captured_at"].translate({ord(c): None for c in "-T:Z"}) == date.decode()
    assert rows["http://a/1"]["refers_to"] == rows["http://b/1"]["record_id"]
    assert rows["http://b/2"]["refers_to"] == rows["http://a/2"]["record_id"]


def test_an_archive_is_a_row_of_gzip_members(spark, tmp_path):
    archives = spark.createDataFrame([("old.arc", bytearray(version_1(OLD)))], "path string, content binary")
    (path, size), = convert_archives(archives, str(tmp_path / "warc")).collect()
    with open(path, "rb") as file:
        data = file.read()
    assert len(data) == size and [f["WARC-Type"] for f, _ in read_warc(data)] == ["warcinfo", "response", "response", "resource"]
