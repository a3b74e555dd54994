import hashlib

import pytest
from pyspark.errors import PySparkException

from txnflow.llm.warc import archived_pages, page_payloads, read_archive, write_archive

# Made-up pages: equal long payloads, equal short ones, null and empty fields, a null and a repeated id.
LONG = "<p>é page</p>" * 20
PAGES = [
    (5, "http://a/5", LONG), (2, "http://a/2", LONG), (2, "http://a/2", LONG), (9, None, LONG), (None, "http://a/n", LONG),
    (3, "http://a/3", "short"), (4, "http://a/4\r\nX: y", "short"), (6, "http://a/6", None), (7, "http://a/7", ""),
    (8, "http://a/8", "x" * 100), (1, "http://a/1", "y" * 300_000),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest")


def test_round_trip(spark, scratch):
    write_archive(pages(spark), f"{scratch}/archive")
    rows = read_archive(spark, f"{scratch}/archive").collect()
    payload = lambda html: (html or "").encode()
    expected = []
    for number, _, html in PAGES:
        first = 2 if html == LONG else number
        kind = ("response", None) if number == first else ("revisit", first)
        expected.append((number or -1, len(payload(html)), hashlib.sha256(payload(html)).hexdigest(), *kind))
    assert sorted(map(str, ((r.page_id or -1, *r[1:5]) for r in rows))) == sorted(map(str, expected))
    for row in rows:
        header, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        length = int(header.split(b"Content-Length: ")[1])
        assert len(rest) == length + 4 and rest.endswith(b"\r\n\r\n") and header.startswith(b"WARC/1.1\r\n")
        body = rest[:-4].partition(b"\r\n\r\n")[2]
        assert body == (bytes(row.payload) if row.record_type == "response" else b"")
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 5


def test_damaged_and_missing_payloads_end_the_read(spark, scratch):
    write_archive(pages(spark, PAGES[5:6]), f"{scratch}/archive")
    stored = spark.read.parquet(f"{scratch}/archive/payloads")
    for name, rows in (("damaged", stored.selectExpr("digest", "encode('changed', 'UTF-8') as payload")), ("missing", stored.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/payloads")
        spark.read.parquet(f"{scratch}/archive/records").write.parquet(f"{scratch}/{name}/records")
        with pytest.raises(PySparkException, match=f"{name} payload"):
            read_archive(spark, f"{scratch}/{name}").collect()


def test_empty_table(spark, scratch):
    write_archive(pages(spark, []), f"{scratch}/archive")
    assert read_archive(spark, f"{scratch}/archive").count() == 0 and page_payloads(pages(spark, [])).count() == 0


def test_every_listed_record_is_rebuilt(spark, scratch):
    pages(spark).drop("digest").write.parquet(f"{scratch}/pages.parquet")
    write_archive(pages(spark), f"{scratch}/archive")
    whole = [hashlib.sha256(r.record).hexdigest() for r in read_archive(spark, f"{scratch}/archive").collect()]
    assert sorted(r.record_sha256 for r in archived_pages(spark, scratch).collect()) == sorted(whole)
