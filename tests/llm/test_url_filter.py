"""Tests for URL filtering. All hosts are synthetic."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from farpoint.llm import judge_urls, queries
from farpoint.llm.bloom_cascade import BloomCascade, digest
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_df,
    read_rows,
    with_conflicting_columns,
)

RULES_SCHEMA = "verdict string, host string, path string"


def brute_force(url: str | None, rules, blocklist=()) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    is_blocklisted = any(f".{host}".endswith(f".{domain}") for domain in blocklist)
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return host, path, rule, verdict


def test_bloom_cascade_is_exact_on_its_key_universe(spark):
    keys_df = spark.range(60_000).select("id", digest(F.col("id")).alias("digest"))
    cascade = BloomCascade.build(
        keys_df.filter("id % 7 = 0"), keys_df.filter("id < 50000"), 2**20
    )
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 60_000 / 7
    membership_df = keys_df.filter("id < 50000").withColumn(
        "found", cascade.members(spark, F.array("digest"))
    )
    assert membership_df.filter("found[0] != (id % 7 = 0)").count() == 0


def test_query_matches_brute_force_without_join_or_shuffle(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search(
        "Join|Exchange", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )
    rows_by_id = collect_by_id(verdicts_df, "page_id")
    blocked_words = set(queries.UNWANTED_HOST_WORDS)
    blocklist = {
        row.host
        for row in rows_by_id.values()
        if blocked_words & set(re.split("[.-]", row.host))
    }
    assert blocklist
    for page in read_rows(sample_dir, "pages"):
        assert rows_by_id[page["page_id"]][1:] == brute_force(
            page["url"], queries.URL_RULES, blocklist
        )


@pytest.mark.parametrize("max_filter_bytes", [2**20, 0], ids=["cascade", "join"])
def test_handles_edge_case_urls_and_conflicting_rules(spark, max_filter_bytes):
    hosts = [
        "net",
        "A.Example.NET",
        "example.net:80",
        "notexample.com",
        "É.example.com",
        "x.org",
    ]
    hosts += ["", ".net", "net.", "u@example.com", "a." * 3_000 + "bad.test"]
    hosts += ["tie.test", "bad.test"]
    paths = ["", "/", "/en", "/en/", "/EN/x", "/de/?q=/fr/", "/fr/1#2", "?/en/"]
    paths += ["/ok/" + "\n" * 9_000]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, None, "", "example.net/en/", "a/?b://x.net/://y.org/fr/"]
    rules = [*queries.URL_RULES, ("allow", "tie.test", "/"), ("block", "tie.test", "/")]
    rules += [("allow", "bad.test", "/ok/")]
    invalid_rules = [
        ("block", "", "/"),
        ("block", None, "/"),
        ("block", "org", None),
        (None, "org", "/"),
    ]
    verdicts_df = judge_urls(
        with_conflicting_columns(
            make_df(spark, [(url,) for url in urls], "url string")
        ),
        make_df(spark, rules * 2 + invalid_rules, RULES_SCHEMA),
        make_df(spark, [("BAD.test",), (None,)], "host string"),
        max_filter_bytes=max_filter_bytes,
    )
    assert_extra_columns_preserved(verdicts_df, ["host", "path", "rule", "verdict"])
    expected = Counter((url, *brute_force(url, rules, ["bad.test"])) for url in urls)
    assert Counter((row.url, *row[-4:]) for row in verdicts_df.collect()) == expected


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_df(spark, [("http://a.net/",)], "url string")
    assert judge_urls(pages_df, make_df(spark, [], RULES_SCHEMA)).first()[-2:] == (
        None,
        "allow",
    )
    assert (
        judge_urls(
            pages_df.limit(0), make_df(spark, queries.URL_RULES, RULES_SCHEMA)
        ).count()
        == 0
    )
