import pytest
from pyspark.sql.functions import col

from clanlens.llm import bloom_cascade
from clanlens.llm.bloom_cascade import BloomCascade
from clanlens.llm.jobs import URL_RULES
from clanlens.llm.url_filter import filter_urls
from tests.llm import brute_force
from tests.llm.made_up import table
from tests.support import assert_rows, physical_plan

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def test_known_verdicts(spark):
    cases = {
        "https://M.Example.ORG/es/1?x=/#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "a://É.com/de/\n://b": ("É.com", "/de/\n://b", "com/de/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(spark, [(None, url) for url in cases] * 2, PAGES)

    result = filter_urls(pages_df, table(spark, URL_RULES, RULES))

    assert_rows(result, [(None, *verdict) for verdict in cases.values()] * 2)
    assert not any(
        operator in physical_plan(result) for operator in ("Join", "Python", "Arrow")
    )


@pytest.mark.parametrize("rules_per_cascade", [25, 1000])
def test_large_rule_set_matches_brute_force(spark, rules_per_cascade):
    rules = [
        ("block" if n % 2 else "allow", f"s{n % 9}.example", f"/{n}") for n in range(40)
    ]
    rules += [("allow", "s1.example", "/1"), ("allow", "a.s2.example", "/")]
    rules.append(("block", "example", ""))
    urls = [f"http://{'ab'[n % 2]}.s{n % 11}.example/{n}" for n in range(500)]
    urls.append("http://" + "x." * 50_000 + "s3.example/3" + "0" * 100_000)
    incomplete_rules = [
        (None, "example", "/"),
        ("block", None, "/"),
        ("block", "example", None),
    ]

    result = filter_urls(
        table(spark, enumerate(urls), PAGES),
        table(spark, rules + incomplete_rules, RULES),
        rules_per_cascade=rules_per_cascade,
    )

    assert_rows(
        result,
        [(i, *brute_force.classify_url(url, rules)) for i, url in enumerate(urls)],
    )


def test_empty_tables(spark):
    assert filter_urls(
        table(spark, [], PAGES), table(spark, URL_RULES, RULES)
    ).isEmpty()
    unmatched_df = filter_urls(
        table(spark, [(1, "x://h/p")], PAGES), table(spark, [], RULES), "block"
    )
    assert_rows(unmatched_df, [(1, "h", "/p", None, "block")])


def test_rejects_invalid_verdict(spark):
    with pytest.raises(Exception, match="Malformed URL rule: blok"):
        filter_urls(
            table(spark, [], PAGES), table(spark, [("blok", "org", "/")], RULES)
        )


def test_cascade_is_exact_despite_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "_LATER_HASHES", 2)
    keys_df = spark.range(20_000).selectExpr("string(id) AS key")
    is_member = col("key").endswith("7")

    cascade = BloomCascade.build(keys_df.filter(is_member), keys_df)

    assert len(cascade.levels) > 4
    assert (
        keys_df.filter(cascade.levels[0].passes(col("key")) & ~is_member).count() > 100
    )
    assert keys_df.filter(cascade.contains(col("key")) != is_member).isEmpty()
