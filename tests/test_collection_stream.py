"""The stream over REST pages: restarts, repeated names, later pages and pages that fail."""

import os

import pytest

from careroute.streaming.collections import read_pages


class Pages:
    """Made-up pages; every fetch is noted in a file."""

    def __init__(self, root, bodies):
        self.log, self.bodies = f"{root}/fetched", bodies

    def __call__(self, url):
        with open(self.log, "a") as f:
            f.write(url + "\n")
        return (200, self.bodies[url]) if url in self.bodies else (404, "")


def test_pages_are_read_once(spark, scratch):
    bodies = {"u1": '[{"a": 1.10}, "é", null]', "u2": "[]", "u3": '[12345678901234567890.5, {"b": [1]}]'}
    fetch = Pages(scratch, bodies)

    def run(*pages):
        if pages:
            spark.createDataFrame(pages, "page_url string, url string").write.mode("append").parquet(f"{scratch}/pages")
        stream = spark.readStream.schema("page_url string, url string").parquet(f"{scratch}/pages")
        return sorted(map(tuple, read_pages(stream, f"{scratch}/out", f"{scratch}/checkpoint", fetch).collect()))

    first = [("p1", 0, '{"a":1.1}'), ("p1", 1, '"é"'), ("p1", 2, "null")]
    assert run(("p1", "u1"), ("p2", "u2"), ("p1", "u1")) == first
    assert run() == first
    assert run(("p1", "u1"), ("p3", "u3")) == [*first, ("p3", 0, "12345678901234567890.5"), ("p3", 1, '{"b":[1]}')]
    assert sorted(open(fetch.log).read().split()) == ["u1", "u2", "u3"]
    with pytest.raises(Exception, match="404"):
        run(("p4", "u4"))
    bodies["u4"] = "[4]"
    assert ("p4", 0, "4") in run()


def test_other_answers_fail(spark, scratch):
    spark.createDataFrame([("p", "u")], "page_url string, url string").write.parquet(f"{scratch}/pages")
    stream = spark.readStream.schema("page_url string, url string").parquet(f"{scratch}/pages")
    with pytest.raises(Exception, match="no JSON array"):
        read_pages(stream, f"{scratch}/out", f"{scratch}/checkpoint", Pages(scratch, {"u": '{"a": 1}'}))
    assert not [f for f in os.listdir(f"{scratch}/out") if f.endswith(".parquet")] if os.path.isdir(f"{scratch}/out") else True
