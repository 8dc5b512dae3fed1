import math
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm.urls import Rule, host_reputation, judge_urls, public_suffix, registered_domain

RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
URLS = [None, "", "no scheme/de/", "http://Example.ORG/es/1", "http://a.example.org/en/12?x#y", "https://org",
        "http://notexample.org/es/", "http://b.com/fr/x", "http://b.com/de/x://z.org/", "http://b.com/en/", "ftp://c.net?q=/de/",
        "http://com/de/", "x://y.com#/fr/", "http://b.com/fr/x", "http://É.com/fr/", "http://u@h.com:80/fr/\n?"]


def parts(url):
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):])[0]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("host", F.lit("clash"))
    rows = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = parts(url)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, best and best.text)
        assert rows[i].verdict == best.verdict if best else rows[i].verdict in ("allow", "block")


@pytest.mark.parametrize("host, suffix, domain", [
    ("a.b.example.com", "com", "example.com"), ("x.shop.co.uk:8080", "co.uk", "shop.co.uk"),
    ("co.uk", "co.uk", "co.uk"), ("com", "com", "com"), ("10.0.0.1:80", "10.0.0.1", "10.0.0.1"), ("", "", "")])
def test_domains(spark, host, suffix, domain):
    row = spark.range(1).select(public_suffix(F.lit(host)), registered_domain(F.lit(host))).first()
    assert tuple(row) == (suffix, domain)


def test_reputation_shrinks_towards_the_domain(spark):
    good = [("a.x.com", True)] * 90 + [("b.x.com", True)] * 1 + [("c.y.com", False)] * 80 + [("d.y.com", True)]
    rows = [*good, ("e.y.com", None), ("f.x.com", None), ("", None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert found["a.x.com"].mean > 0.9 and found["c.y.com"].mean < 0.1
    assert found["e.y.com"].mean < found["f.x.com"].mean  # unseen hosts follow their domain
    assert found["e.y.com"].mean < found["d.y.com"].mean < found["b.x.com"].mean
    assert all(0 <= r.lower <= r.mean <= r.upper <= 1 and not math.isnan(r.mean) for r in found.values())


def test_blocks_hosts_of_bad_pages_only(spark):
    urls = [f"http://bad.com/de/{i}" for i in range(50)] + [f"http://good.com/fr/{i}" for i in range(50)]
    rows = [(i, u) for i, u in enumerate([*urls, "http://bad.com/en/", "http://good.com/en/"])]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert (found[100], found[101]) == ("block", "allow")


def test_empty_table_and_no_labels(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, RULES).collect() == []
    one = spark.createDataFrame([(1, "http://q.net/")], "page_id long, url string")
    assert judge_urls(one).first().verdict == "allow"
