import os
import re

from tallyspark.llm import queries, urls


def plain_canonical(host, path):
    """The canonical form by repeated replacement."""
    host = re.sub(r":[0-9]*$", "", host.split("@")[-1]).rstrip(".")
    path = re.sub(rb"%([0-9a-fA-F]{2})", lambda m: bytes([int(m[1], 16)]), path.encode())
    path = re.sub(rb"/\.(?=/|$)", b"/.", path)
    while re.search(rb"/\.(/|$)", path):
        path = re.sub(rb"/\.(/|$)", b"/", path, count=1)
    while m := re.search(rb"(/[^/]*)?/\.\.(/|$)", path):
        path = path[:m.start()] + b"/" + path[m.end():]
    return b"." + host.encode() + (path or b"/")


def plain_pattern(host, path, patterns):
    def matches(pattern):
        parts = (re.escape(x.encode()) if x[:1] != "*" else b"[^/]*" if x == "*" else b".*" for x in re.split(r"(\*\*?)", pattern))
        return re.fullmatch(b"".join(parts), plain_canonical(host, path), re.S)
    return max((p for p in patterns if host and matches(p.pattern)), key=lambda p: len(p.pattern.replace("*", "")), default=None)


def plain_verdict(url, rules, patterns=urls.PATTERNS):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    free = None if best else plain_pattern(host, path, patterns)
    return host, path, best and best.name, (best or free).verdict if best or free else "allow", free and free.pattern


def test_matches_plain_rules(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect()}
    for r in queries.url_verdicts(spark, root).collect():
        assert tuple(r)[1:] == plain_verdict(pages[r.page_id], queries.URL_RULES)


def test_odd_urls(spark):
    # Made-up URLs, with other URLs in their paths and queries.
    given = [None, "", "example.com/en/", "HTTP://WWW.Example.COM/en/x", "http://example.com", "http://example.com?x=/en/",
             "http://notexample.com/en/", "http://a.net/x.example.com/en/", "https://a.net/fr/?u=http://b.com/",
             "x://y://example.com/en/", "http://example.com/EN/", "http://é.com/" + "a" * 5000, "http://com/", "http://a\nb.com/"]
    rules = [*queries.URL_RULES, *(urls.Rule("block", f"host{i}.example.org", f"/{'p' * i}/") for i in range(30))]
    given += ["http://x.host12.example.org/pppppppppppp/q", "http://host12.example.org/ppp/q"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id bigint, url string").selectExpr("*", "'x' AS host", "1 AS key")
    for r in urls.filter_urls(pages, rules).collect():
        assert tuple(r)[1:] == plain_verdict(given[r.page_id], rules)
    assert urls.filter_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.filter_urls(pages, [], default="block", patterns=[]).collect()} == {"block"}


def test_patterns_judge_what_no_rule_fits(spark):
    # Made-up URLs that write the same place in several ways.
    given = ["http://big-casino.example.org", "http://casino.org:8080/x", "http://me@x.FREE-BETS.example.net.:80/en/1", "http://alphabets.org/",
             "http://a.org/x/%2e%2E/login", "http://a.org/./wp-admin/./x", "http://a.org/wp-admin", "http://a.org/p/../cart/", "http://a.org/b.exe",
             "http://a.org/b%2Eexe?x=1", "http://a.org/b.exe/c", "http://a.org/../../b.zip", "http://a.org/c/d/../..", "http://a.org/%zz%",
             "http:///login", "http://a.org/casino/", "http://adult-x.example.net/de/1", None, "http://a.org/" + "é/" * 3000 + "x.png"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id bigint, url string")
    got = {r.page_id: r for r in urls.filter_urls(pages, queries.URL_RULES).collect()}
    for k, url in enumerate(given):
        assert tuple(got[k])[1:] == plain_verdict(url, queries.URL_RULES)
    assert [k for k in got if got[k].verdict == "block"] == [0, 1, 2, 4, 5, 7, 8, 9, 11, 16, 18]
