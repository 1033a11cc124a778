"""Pages written to archives and read back."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from marketlake.llm import warc

ROWS = [
    (1, "http://a.example/", "é" * 1000 + warc.START + "x" + warc.START),
    (2, "http://a.example/\n2", "é" * 1000 + warc.START + "x" + warc.START),
    (3, None, None),
    (4, "", ""),
    (None, "http://b.example/", "no id"),
    (5, "http://c.example/", "abc\r\n\r\n" * 700),
    (5, "http://c.example/", "abc\r\n\r\n" * 700),
    (6, "http://d.example/", "small"),
    (7, "http://d.example/", "small"),
]


def by_hand(least_bytes):
    out, firsts = set(), {}
    for page, _, html in sorted(set(ROWS), key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = firsts.setdefault(digest, page) if len(payload) >= least_bytes else page
        out.add((page, len(payload), digest, "response" if first == page else "revisit", None if first == page else first))
    return out


@pytest.mark.parametrize("least_bytes, chunk_bytes", [(0, 101), (0, 1 << 16), (10, 1000)])
def test_round_trip(spark, tmp_path, least_bytes, chunk_bytes):
    pages = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, digest string")
    path = f"{tmp_path}/archive"
    warc.write_archives(pages, path, least_bytes=least_bytes, chunk_bytes=chunk_bytes)
    found = warc.archived_pages(spark, path)
    assert {tuple(r) for r in found.collect()} == by_hand(least_bytes)
    assert found.count() == len(set(ROWS))


def test_records_state_their_lengths(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archive", chunk_bytes=500)
    for part in Path(tmp_path, "archive").glob("part-*"):
        left = gzip.decompress(part.read_bytes())
        while left:
            head, _, rest = left.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(next(line for line in head.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
            assert rest[length : length + 4] == b"\r\n\r\n"
            left = rest[length + 4 :]


def test_damage_is_found(spark, tmp_path):
    page = spark.createDataFrame([(1, "u", "abc" * 100)], "page_id long, url string, html string")
    warc.write_archives(page, f"{tmp_path}/archive", chunk_bytes=100)
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path, "archive").glob("part-*"))
    damaged = Path(tmp_path, "damaged")
    damaged.mkdir()
    (damaged / "part.gz").write_bytes(gzip.compress(text.replace(b"cabca", b"cabba", 1)))
    with pytest.raises(Exception, match="is damaged at chunk 1"):
        warc.archived_pages(spark, str(damaged)).collect()


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archive")
    assert warc.archived_pages(spark, f"{tmp_path}/archive").count() == 0
