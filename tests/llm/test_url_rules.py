"""URL verdicts against a plain loop over all rules."""

import itertools

from tableaudit.llm.url_rules import judge_urls, rule_table

RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
    ("block", "net/fr/"), ("block", "a.b.example.com/"), ("block", "exam.com/"), ("allow", "example.com/en/ok"),
]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:]
    path = path[: min((path.index(c) for c in "?#" if c in path), default=len(path))]
    fits = []
    for verdict, rule in RULES:
        rule_host, _, tail = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + tail):
            fits.append((-len(rule), rule, verdict))
    return host, path, *(min(fits)[1:] if fits else (None, "allow"))


def test_verdicts_equal_a_loop_over_the_rules(spark):
    hosts = ["com", "example.com", "www.example.com", "WWW.Example.COM", "x.a.b.example.com", "exam.com", "notexample.com", "net",
             "m.site.net", "org", "", "example.com.", ".com", "com.net", "example-x.com", "example.com:80", "ÄB.com", "x\ny.com"]
    paths = ["", "/", "/en", "/en/", "/en/ok?q=/fr/", "/es/1#a", "/fr/?x", "?a=://b", "#/en/", "/EN/", "/en/\n1"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "://", "example.com/en/", "http:/example.com", "a\nb://example.com/en/", "http://x://example.com/en/"]
    rows = [(i % 400, u, "clash", "clash") for i, u in enumerate(urls + urls[:50])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = sorted((tuple(r) for r in judge_urls(pages, rule_table(spark, RULES)).collect()), key=repr)
    assert got == sorted(((i, *expected(u)) for i, u, *_ in rows), key=repr)
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).collect() == []
