import base64
import glob
import gzip
import hashlib

from llm.rows import odd_texts
from pyspark.sql import functions as F

from waveshape.llm import warc
from waveshape.session import fresh_dir


def archive(spark, pages, **options):
    work = fresh_dir(spark, "test")
    warc.write_monolithic(pages, f"{work}/whole", **options)
    warc.normalise(spark, f"{work}/whole", f"{work}/parts")
    return work


def test_round_trip_with_revisits(spark):
    texts = odd_texts() + ["WARC/1.1\r\n\r\n", "\r\n\r\n", "same", "same"]
    rows = [(k, None if k == 3 else f"http://a.example/{k}\r\nX: 1", t, "extra") for k, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{archive(spark, pages, file_bytes=200_000)}/parts").collect()}
    assert len(got) == len(rows)
    payloads = [(t or "").encode() for t in texts]
    for k, payload in enumerate(payloads):
        first = payloads.index(payload)
        assert got[k].payload_bytes == len(payload)
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if first == k else ("revisit", first))
        assert got[k].payload == (payload if first == k else None)


def test_index_leads_to_single_records(spark):
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", f"<p>{k}</p>" * k) for k in range(50)], "page_id long, url string, html string")
    work = archive(spark, pages)
    folders = glob.glob(f"{work}/parts/archive=*")
    seen = set()
    for folder in folders:
        (data,), (index,) = (glob.glob(f"{folder}/part={part}/part-*") for part in ("warc", "index"))
        content = open(data, "rb").read()
        assert gzip.decompress(content).count(b"WARC/1.1\r\n") == len(open(index).read().splitlines())
        for line in open(index).read().rstrip("\0\n").splitlines():
            name, offset, length, kind = line.split()
            record = gzip.decompress(content[int(offset) : int(offset) + int(length)])
            assert record.startswith(b"WARC/1.1\r\n") and f"<{name}>".encode() in record
            seen.add(name)
    assert len(seen) == 50


def test_null_and_repeated_ids_and_no_rows(spark):
    pages = spark.createDataFrame([(None, None, "x"), (2, "u", "x"), (2, "u", "x")], "page_id long, url string, html string")
    got = warc.read_archives(spark, f"{archive(spark, pages)}/parts").collect()
    assert sorted((r.page_id or 0, r.record_type) for r in got) == [(0, "response"), (2, "response"), (2, "response")]
    assert warc.read_archives(spark, f"{archive(spark, pages.where(F.lit(False)))}/parts").collect() == []
