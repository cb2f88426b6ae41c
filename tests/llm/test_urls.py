from __future__ import annotations

import random
import re
from collections import Counter

from shoplens.llm.jobs import URL_RULES
from shoplens.llm.urls import judge_urls

RULE_SCHEMA = "verdict string, host string, path string"


def judged_one_by_one(url: str | None, rules: list[tuple]) -> tuple:
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1], match[2]) if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(own + prefix), own + prefix, verdict) for verdict, own, prefix in rules
               if (host == own or host.endswith(f".{own}")) and path.startswith(prefix)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_policy_on_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = Counter(map(tuple, judge_urls(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).collect()))
    assert got == Counter((row.page_id, *judged_one_by_one(row.url, URL_RULES))
                          for row in pages.collect())


def test_nested_rules_and_odd_urls(spark):
    rnd = random.Random(2)
    labels = ["a", "b", "c", "ab", "ba"]
    hosts = {".".join(rnd.choices(labels, k=rnd.randint(1, 3))) for _ in range(40)}
    rules, lengths = [], set()
    for host in sorted(hosts):
        path = "/" + "".join(rnd.choices("ab/", k=rnd.randint(0, 3)))
        if (host[-1], len(host + path)) not in lengths:  # so that the longest rule is one
            lengths.add((host[-1], len(host + path)))
            rules.append((rnd.choice(["allow", "block"]), host, path))
    urls = [f"http://{'.'.join(rnd.choices(labels, k=rnd.randint(1, 5)))}/"
            f"{''.join(rnd.choices('ab/?', k=rnd.randint(0, 6)))}" for _ in range(2000)]
    urls += [None, "", "a.b/c", "://", "http://", "HTTP://A.B", "x\ny://b.a/a", "http://a.b/ab#://c/"]
    urls += ["http://c.b/ab"] * 1000  # one host holds a third of all pages
    pages = [(at // 2 or None, url, "extra", 1) for at, url in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, host string, range int"),
                     spark.createDataFrame(rules, RULE_SCHEMA)).collect()
    assert Counter(map(tuple, got)) == Counter(
        (page_id, *judged_one_by_one(url, rules)) for page_id, url, *_ in pages)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    assert judge_urls(pages, rules).collect() == []
    one = spark.createDataFrame([(1, "http://a.com/de/")], "page_id long, url string")
    assert [tuple(row) for row in judge_urls(one, rules.limit(0)).collect()] == [
        (1, "a.com", "/de/", None, "allow")]
