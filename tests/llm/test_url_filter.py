"""URL rules by hand-worked cases, and the models by URLs that differ in their letters."""

import random

from revmine.llm import jobs
from revmine.llm.url_filter import RULES, Rule, filter_urls


def test_rules(spark):
    urls = [("http://a.example.net/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
            ("HTTPS://B.Example.NET/EN/1", "b.example.net", "/EN/1", "net/", "block"),
            ("x://example.com/de/#a://b/", "example.com", "/de/", "example.com/de/", "block"),
            ("http://badexample.com/de/1", "badexample.com", "/de/1", None, None),
            ("http://m.org/fr/", "m.org", "/fr/", "org/fr/", "allow"), ("http://net", "net", "", None, None),
            ("http://a.net?q/", "a.net", "", None, None), ("//a.net/x", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None)]
    frame = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = sorted(filter_urls(frame).collect())
    for row, (_, host, path, rule, verdict) in zip(got, urls, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert filter_urls(frame.where("false")).count() == 0
    assert {r.verdict for r in filter_urls(frame, rules=()).collect()} == {"allow"}


def test_models_tell_unruled_urls_apart(spark):
    rng = random.Random(8)
    make = lambda letters: "".join(rng.choice(letters) for _ in range(12))
    kinds = {"good": "abcde", "bad": "vwxyz"}
    rows = [(i, f"http://{make(kinds[k])}.{'ruled' if i % 2 else 'free'}.{k}/") for i, k in enumerate(["good", "bad"] * 300)]
    rows = [(i, u if "ruled" in u else u.replace(".good", ".com").replace(".bad", ".com")) for i, u in rows]
    rows += [(1000 + i, f"http://{make(kinds[k])}.ruled.{k}/") for i, k in enumerate(["good", "bad"] * 200)]
    rules = (Rule("allow", "good"), Rule("block", "bad"))
    got = [r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).collect() if r.rule is None]
    right = [(r.verdict == "allow") == (r.host[0] in "abcde") for r in got]
    assert len(right) == 300 and sum(right) > 290


def test_job_judges_every_page(spark, odd):
    rows = jobs.judged_urls(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert all(r.verdict == next(x.verdict for x in RULES if x.name == r.rule) for r in rows if r.rule)
    assert {r.verdict for r in rows if r.rule is None} == {"allow", "block"}


def test_models_read_what_follows_the_path(spark):
    # Made-up URLs: what the rules block carries a session, what they allow doesn't.
    urls = [f"http://a{i}.net/page?session={i * 7919}" for i in range(300)] + [f"http://a{i}.example.net/en/page?view=plain" for i in range(300)]
    urls += ["http://other.info/page?session=7001234", "http://other.info/page?view=plain"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r.page_id: r.verdict for r in rows if r.rule is None} == {600: "block", 601: "allow"}
