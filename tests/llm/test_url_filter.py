"""URL verdicts: rules on hand-written URLs, models on URLs without a rule.

All URLs are made up for the test."""

from __future__ import annotations

import random

from lakeloom.llm.url_filter import judge_urls

URLS = {
    "http://Shop.Example.NET/en/a?x=/b": ("shop.example.net", "/en/a", "example.net/en/", "allow"),
    "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "https://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
    "https://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
    "https://net": ("net", "", None, None),
    "https://net/": ("net", "/", "net/", "block"),
    "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
    "https://example.com?q=/de/": ("example.com", "", None, None),
    "ftp://h/a://b/c": ("h", "/a://b/c", None, None),
    "no scheme": ("", "", None, None),
    "://": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, "block"),
    "http://É.org/fr/é\n/x": ("É.org", "/fr/é\n/x", "org/fr/", "allow"),
    "http://x.com/" + "a" * 20_000: ("x.com", "/" + "a" * 20_000, None, None),
}


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x", "y", 1) for i, u in enumerate(urls)], "page_id long, url string, symbols string, host string, gram int")


def test_rules(spark):
    urls = [*URLS, *URLS]  # repeated rows too
    rows = judge_urls(pages(spark, urls)).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = URLS[urls[row["page_id"]]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")


def test_models_judge_urls_like_those_with_rules(spark):
    rng = random.Random(1)
    good = lambda host: f"https://{host}/fr/{rng.choice(['guide', 'article', 'history'])}-{rng.choice(['river', 'garden', 'music'])}"
    bad = lambda host: f"https://{host}/{rng.choice(['xxx', 'qqz', 'zzx'])}{rng.choice(['jjk', 'vvq', 'wxz'])}?id={rng.randrange(99)}"
    urls = [good(f"a{i}.org") for i in range(200)] + [bad(f"a{i}.net") for i in range(200)]
    urls += [good("a.info") for _ in range(50)] + [bad("a.info") for _ in range(50)]
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(pages(spark, urls)).collect()}
    assert sum(verdicts[i] == "allow" for i in range(400, 450)) >= 48
    assert sum(verdicts[i] == "block" for i in range(450, 500)) >= 48


def test_empty_table_and_nothing_to_learn_from(spark):
    assert judge_urls(pages(spark, ["x"]).where("false")).count() == 0
    assert [r["verdict"] for r in judge_urls(pages(spark, ["https://a.com/x"])).collect()] == ["allow"]


def test_runs_without_python(spark):
    plan = judge_urls(pages(spark, ["https://a.com/x"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
