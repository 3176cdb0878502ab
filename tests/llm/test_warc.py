"""Archives made up for the test: segments out of order, chunked and plain bodies."""

import gzip
import os

import pytest

from userlake.llm.warc import read_warc


def record(kind, name, block, **headers):
    lines = {"WARC-Type": kind, "WARC-Record-ID": name, "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in headers.items()}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_segments_chunks_and_revisits(spark, scratch):
    body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n7;x=1\r\n, world\r\n0\r\n\r\n"
    one = record("continuation", "<c2>", body[60:], WARC_Segment_Number=3, WARC_Segment_Origin_ID="<a>", WARC_Segment_Total_Length=len(body))
    one += record("warcinfo", "<i>", b"x") + record("response", "<a>", body[:20], WARC_Segment_Number=1)
    two = record("continuation", "<c1>", body[20:60], WARC_Segment_Number=2, WARC_Segment_Origin_ID="<a>")
    two += record("revisit", "<r>", b"", WARC_Refers_To="<a>") + record("response", "<p>", b"HTTP/1.1 200 OK\r\n\r\nplain")
    open(os.path.join(scratch, "one.warc"), "wb").write(one)
    open(os.path.join(scratch, "two.warc.gz"), "wb").write(gzip.compress(two))
    got = {r.record_id: r for r in read_warc(spark, scratch).collect()}
    assert bytes(got["<a>"].payload) == b"hello, world" and bytes(got["<p>"].payload) == b"plain"
    assert (got["<r>"].payload_bytes, got["<r>"].payload_digest) == (12, got["<a>"].payload_digest)
    assert set(got) == {"<a>", "<p>", "<r>"}
    os.mkdir(os.path.join(scratch, "broken"))
    open(os.path.join(scratch, "broken", "one.warc"), "wb").write(one)
    with pytest.raises(Exception, match="incomplete record"):
        read_warc(spark, os.path.join(scratch, "broken"))
