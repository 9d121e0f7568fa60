"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.llm.bloom_cascade import build_cascade
from adtally.llm.url_filter import classify_urls
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_df,
    with_conflicting_columns,
)

TEXT = pa.string()


def make_pages_df(spark, urls):
    return make_df(spark, enumerate(urls), page_id=pa.int64(), url=TEXT)


def make_rules_df(spark, rules):
    return make_df(spark, rules, host=TEXT, path=TEXT, verdict=TEXT)


def brute_force(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + tail
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    if matching_rules:
        return host, path, max(matching_rules)[3], max(matching_rules)[2]
    return (
        host,
        path,
        None,
        "block" if "casino" in re.findall("[a-z]+", host) else "allow",
    )


def test_multilevel_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(0, 6_000, 1, 2).selectExpr(
        "id % 3000 AS id", "string(id % 3000) AS key"
    )
    members = spark.range(0, 3_500, 50).selectExpr("string(id) AS key")
    cascade = build_cascade(members, universe, max_rate=0.25)
    assert len(cascade.levels) > 2
    membership = universe.select("id", cascade.contains_each(spark, F.array("key"))[0])
    assert all(is_member == (key % 50 == 0) for key, is_member in membership.collect())
    with pytest.raises(ValueError, match="more than 10 bytes"):
        build_cascade(members, universe, max_bytes=10)


def test_classification_matches_brute_force(spark):
    rng = random.Random(0)
    labels = [
        "net",
        "org",
        "example",
        "Example",
        "xnet",
        "casino-7",
        "casinos",
        "É",
        "",
        "net:80",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/en/x",
        "/EN/",
        "/de/é\n",
        "?a=/en/",
        "/fr#/",
        "/x://net/",
    ]
    urls = [None, "", "net/", "://", "://net/", "http://net/" + "x" * 100_000] + [
        f"http://{'.'.join(rng.choices(labels, k=rng.randint(1, 4)))}{rng.choice(paths)}"
        for _ in range(1_500)
    ]
    rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("org", "/en/x", "allow"),
        ("net.org", "/", "block"),
        ("example", "", "allow"),
        ("xnet", "/de", "allow"),
        ("xnet", "/de", "block"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("or", "g/", "block"),
    ]
    pages = with_conflicting_columns(make_pages_df(spark, urls)).withColumn(
        "host", F.lit(1)
    )
    result = collect_and_check_passthrough(
        classify_urls(pages, make_rules_df(spark, rules * 2 + invalid_rules))
    )
    assert len(result) == len(urls)
    for row in result:
        actual = tuple(row[name] for name in ("host", "path", "rule", "verdict"))
        assert actual == brute_force(row["url"], rules)
        assert (row["banned_word"] == "casino") == (actual[2:] == (None, "block"))


def test_plan_has_no_join_or_shuffle(spark):
    rules = make_rules_df(spark, [("NET", None, "block")])
    classified = classify_urls(make_pages_df(spark, ["http://a.net/"]), rules)
    assert not re.search(
        "Join|Exchange", classified._jdf.queryExecution().executedPlan().toString()
    )
    assert classified.head().rule == "net"


def test_empty_tables(spark):
    empty_rules = make_rules_df(spark, [])
    assert classify_urls(make_pages_df(spark, []), empty_rules).collect() == []
    assert (
        classify_urls(make_pages_df(spark, ["http://casino/"]), empty_rules, [])
        .head()
        .verdict
        == "allow"
    )
