"""URL verdicts against rules applied one by one."""

import itertools

from ledgerlark.llm.url_rules import SITE_RULES, judge_urls


def by_each_rule(url):
    url = url or ""
    if "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule in SITE_RULES:
        of_host, _, of_path = rule.name.partition("/")
        if (host == of_host or host.endswith("." + of_host)) and path.startswith("/" + of_path):
            fits.append((len(rule.name), rule.name, rule.action))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_site_rules(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "badexample.com", "com", "x.net", "net", "example.com:80", "org", "", "é.net"]
    paths = ["", "/", "/en/", "/en/1?x=/fr/", "/en", "/EN/", "/fr/2#/es/", "?a/en/", "/x\ny/", "//en/", "/es/http://b.com/en/"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "example.com/en/", "://net/fr/", "a\nb://x.net/fr/", "x://y://net/fr/"]
    rows = list(enumerate(urls)) * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=SITE_RULES).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got) == sorted((i, *by_each_rule(u)) for i, u in rows)


def test_patterns_decide_only_where_no_site_rule_does(spark):
    rows = [(1, "http://m.ads-track.example.com/es/1/"), (2, "http://m.ads-track.example.org/es/1/"), (3, "http://loads.example.org/x"), (4, "http://a.org/login")]
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got == {1: ("com/", "allow"), 2: ("tracker host", "block"), 3: (None, "allow"), 4: ("log-in page", "block")}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
