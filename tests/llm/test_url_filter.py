import random
import re

from citelens.llm import url_filter as U

RULES = [U.Rule("net/", "block"), U.Rule("example.net/en/", "allow"),
         U.Rule("example.com/de/", "block"), U.Rule("org/fr/", "allow")]


def decide(url):
    """Host, path and longest fitting rule, in plain Python."""
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r.pattern for r in RULES for name, rest in [r.pattern.split("/", 1)]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + rest)]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_odd_urls(spark):
    urls = ["http://a.NET/x?q#f", "https://m.example.net/en/1", "http://example.net", "x.net/", None,
            "", "://", "http://notnet/", "http://example.com/de/?a", "a://b.org/fr/x://c", "http://É.ORG/fr/",
            "http://a.net?x/y", "http://a.net\n/x"] * 2
    rows = U.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES)
    got = {r.page_id: r for r in rows.collect()}
    verdicts = {r.pattern: r.verdict for r in RULES}
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == decide(url), url
        assert got[i].verdict == verdicts.get(got[i].rule, got[i].verdict)
        assert got[i].verdict in ("allow", "block")


def test_model_judges_urls_without_a_rule(spark):
    # Made-up hosts: allowed ones read like papers, blocked ones like games of chance.
    rng = random.Random(1)
    good, bad = ["daily", "paper", "review", "science"], ["lucky", "jackpot", "bonus", "poker"]
    name = lambda words: "-".join(rng.sample(words, 2)) + str(rng.randrange(30))
    rules = [U.Rule("good/", "allow"), U.Rule("bad/", "block")]
    urls = [f"http://{name(good)}.good/a" for _ in range(200)] + [
        f"http://{name(bad)}.bad/a" for _ in range(200)]
    new = [f"http://{name(w)}.info/a" for w in (good, bad) for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls + new)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in U.judge_urls(pages, rules).collect()}
    right = [got[400 + i] == ("allow" if i < 50 else "block") for i in range(100)]
    assert sum(right) >= 95


def test_empty_table(spark):
    assert U.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
