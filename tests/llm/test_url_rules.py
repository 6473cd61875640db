import re

from rivulet.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("a.b.example.org", "/x/long", "block"), ("same.org", "/", "block"), ("same.org", "/", "allow"), (None, "/", "block"),
]
URLS = [
    "http://EXAMPLE.net/en/1?x=/", "https://a.example.net/de/", "http://xnet/", "http://net", "http://net/", "http://example.com/de",
    "http://example.com/de/x#y", "http://org/fr/", "http://c.a.b.example.org/x/longer/y", "http://a.b.example.org/x/lo", "http://www.same.org/",
    "no scheme.net/", "", None, "http://", "ftp://u@h.net:80/a://b.org/", "http://é.net/É/", "http://x.net?a/", "http://" + "a." * 3000 + "net" + "/b" * 3000,
]


def judged(url: str | None) -> tuple[str, str, str | None, str]:
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = [(len(h + p), v, h + p) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "a clash") for i, u in enumerate(URLS + URLS[:3])], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(URLS) + 3
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == judged(r["row"].url)
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.where("false")).collect()} == {"allow"}
