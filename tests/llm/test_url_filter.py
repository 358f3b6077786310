"""URL verdicts against plain rule matching."""

from __future__ import annotations

import re

from eventlens.llm import url_filter as uf
from eventlens.llm.rows import constant_rows

from .conftest import by_id


def plain(url, rules):
    host = path = ""
    if "://" in (url or ""):
        rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fitting = [(len(h + p), h + p, action) for action, h, p in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_urls_match_plain_rules(spark, stored):
    hosts = ["com", "EXAMPLE.com", "www.example.com", "a.www.example.com", "anexample.com", "x.net", "net", ".com", ""]
    paths = ["", "/", "/en", "/en/", "/en/a/b/c", "/es/?q=/fr/", "/fr/#x", "?a=/en/", "/En/", "//en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/en/", "://com/", "a://b://com/en/",
                                                              "http://" + "a." * 3000 + "com/" + "en/" * 3000]
    pages = stored([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id bigint, url string, host string")
    got = uf.judge_urls(pages, constant_rows(spark, uf.RULES, ["action", "host", "path"]))
    assert by_id(got.collect()) == by_id((i, *plain(u, uf.RULES)) for i, u in enumerate(urls * 2))


def test_cascade_is_exact_over_its_universe(spark):
    every = spark.range(4000).selectExpr("concat('key', id) AS key")
    listed = spark.range(0, 4000, 7).selectExpr("concat('key', id) AS key")
    cascade = uf.build_cascade(listed, every)
    found = every.where(uf.is_listed(every.key, cascade)).collect()
    assert len(cascade) > 1 and by_id(found) == by_id(listed.collect())


def test_empty_table(spark, stored):
    rules = constant_rows(spark, uf.RULES, ["action", "host", "path"])
    assert uf.judge_urls(stored([], "page_id bigint, url string"), rules).collect() == []
