"""The WARC archive gives back what was put in."""

import base64
import hashlib

import pytest

from roundlog.llm import warc

PAGES = [(1, "http://a", "<p>é</p>"), (2, "http://b\r\nX: y", "<p>é</p>"), (3, None, None), (4, "http://c", ""), (5, "http://d", "long\r\n\r\nbody"), (None, "http://e", "lone")]


@pytest.fixture
def archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    return path


def test_round_trip_and_revisits(spark, archive):
    rows = {r["page_id"]: r for r in warc.read_archive(spark, archive).collect()}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert bytes(rows[page_id]["payload"]) == payload and rows[page_id]["payload_bytes"] == len(payload)
        assert rows[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kinds = {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()}
    assert kinds == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert spark.read.parquet(f"{archive}/payloads").count() == 4


def test_small_payloads_are_not_revisited(spark, tmp_path):
    path = str(tmp_path / "small")
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z", min_revisit_bytes=1)
    kinds = {r["page_id"]: r["record_type"] for r in warc.read_archive(spark, path).collect()}
    assert kinds[3] == kinds[4] == "response" and kinds[1] == "revisit"


def test_exported_files_parse_as_warc(spark, archive, tmp_path):
    warc.export_warc(warc.read_archive(spark, archive), str(tmp_path / "files"))
    found = []
    for file in (tmp_path / "files").glob("part-*"):
        data = file.read_bytes()
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            size = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
            found.append(data[:size].decode())
            assert data[size:size + 4] == b"\r\n\r\n"
            data = data[size + 4:]
    assert sorted(found) == sorted(["", "", "<p>é</p>", "", "long\r\n\r\nbody", "lone"])


def test_a_damaged_payload_is_noticed(spark, archive, tmp_path):
    other = str(tmp_path / "damaged")
    spark.read.parquet(f"{archive}/headers").write.parquet(f"{other}/headers")
    spark.read.parquet(f"{archive}/payloads").selectExpr("digest", "cast('changed' as binary) payload").write.parquet(f"{other}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, other).collect()
