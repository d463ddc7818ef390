"""Url rules against a plain reading of them, on whole tables and on urls made up for the test."""

import re

from pyspark.sql import functions as F

from triagekit.llm import jobs
from triagekit.llm.url_filters import judge_urls

# Urls made up for the test.
URLS = [None, "", "com/", "http://", "http://com", "http://com/", "HTTP://EXAMPLE.COM/en/x", "http://xexample.com/en/", "http://example.com/en", "x://a.example.com/en/?q",
        "http://www.example.com/en/a/b", "http://a.www.example.com/en/", "http://www.example.com/EN/", "http://é.net/es/://x", "http://x.net?/es/", "http://x.net#/es/",
        "http://x.net:80/es/", "http://x.net/es//", "http://..net/fr/", "http://x\n.net/fr/\n#", "a://b://c.net/fr/", "http://net/es/" + "a/" * 3000, "http://" + "a." * 3000 + "net/fr/"]


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_rules_equal_a_plain_reading(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url")
    odd = spark.createDataFrame([(-i, u) for i, u in enumerate(URLS + URLS[:9])], "page_id long, url string")
    rules = jobs.PAGE_RULES + [("net", "/es/a/a/", "allow"), ("www.example.com", "/", "block")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = pages.union(odd).withColumns({"rule": F.lit(1), "digest": F.lit(2), "prefix": F.lit(3)})  # clashing names
    got = judge_urls(rows, table).select("url", "host", "path", "rule", "verdict").collect()
    assert len(got) == rows.count()
    assert [r for r in got if tuple(r)[1:] != plain(r.url, rules)] == []


def test_page_verdicts_and_empty_tables(spark, sf001):
    rows = jobs.page_verdicts(spark, sf001)
    urls = dict(map(tuple, spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()))
    assert sorted(map(tuple, rows.collect())) == sorted(((k, *plain(u, jobs.PAGE_RULES)) for k, u in urls.items()))
    assert "Python" not in rows._jdf.queryExecution().toString()
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("url")
    assert {r.verdict for r in judge_urls(pages, none, default="block").collect()} == {"block"}
    assert judge_urls(pages.where("false"), none).count() == 0
