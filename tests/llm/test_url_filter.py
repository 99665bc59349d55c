"""Tests for URL filtering. All hosts and rules are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rollkeep.llm.digest_index import DigestIndex
from rollkeep.llm.url_filter import UrlFilter
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import lower

RULE_SCHEMA = "host string, path string, verdict string"


def reference_match_url(url, rules):
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = address.partition("/")[0]
    host, path = lower(host), address[len(host) :]
    matching_rules = [
        (len(name + prefix), len(name), verdict, name + prefix)
        for name, prefix, verdict in (
            (lower(name), prefix or "", verdict)
            for name, prefix, verdict in rules
            if name
        )
        if f".{host}".endswith(f".{name}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("segment_bytes", [2**20, 3000])
def test_verdicts_match_brute_force(spark, segment_bytes):
    rng = random.Random(8)

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "ba", "Net", "É", "org"], k=rng.randrange(min_labels, 5))
        )

    def random_path():
        return "".join(rng.choices(["/", "/en", "/EN", "/é/"], k=rng.randrange(3)))

    rules = [
        (random_host(2), random_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    rules += [("org", None, "block"), ("net", "/", "allow"), ("net", "/", "block")]
    rules += [(None, "/", "block"), ("", "", "block")]
    urls = [
        f"https://{random_host(1)}{random_path()}{rng.choice(['', 'x', '?u=http://org/', '#/en'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        None,
        "",
        "a.org/en",
        "://",
        "x://org",
        "http://org.",
        "http://u@a.org:80/",
    ]
    urls += ["http://a.org/\n/x", "http://..org"]
    urls += ["http://" + "a." * 50_000 + "org/" + "p" * 100_000]
    pages = make_df(spark, "url string", [(url,) for url in urls]).withColumns(
        {"host": lit(1), "winner": lit(2)}
    )
    url_filter = UrlFilter(
        make_df(spark, RULE_SCHEMA, rules), segment_bytes=segment_bytes
    )
    expected = [reference_match_url(url, rules) for url in urls]
    assert_same_rows(url_filter.judge(pages).drop("winner"), expected)
    assert_same_rows(
        url_filter.keep(pages),
        [(url, 1, 2) for url, *_, verdict in expected if verdict == "allow"],
    )
    assert url_filter.judge(pages.limit(0)).collect() == []


def test_digest_collisions_are_resolved_by_stored_keys(spark):
    index = DigestIndex.build(
        spark.range(200).select(col("id").cast("string").alias("key"), "id"), mask=3
    )
    matches = index.probe(pa.array(["7", "absent", "199", "7", ""]))
    assert_same_rows(matches.select(["position", "id"]), [(0, 7), (2, 199), (3, 7)])


def test_empty_rules_return_default_verdict(spark):
    actual = UrlFilter(make_df(spark, RULE_SCHEMA, []), "block").judge(
        make_df(spark, "url string", [("http://a.org/",)])
    )
    assert_same_rows(actual, [("http://a.org/", "a.org", "/", None, "block")])


@pytest.mark.parametrize(
    "rule", [("a.org", "en", "block"), ("a.org/en", "", "block"), ("a.org", "/", None)]
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError, match="1 rules"):
        UrlFilter(make_df(spark, RULE_SCHEMA, [rule]))
