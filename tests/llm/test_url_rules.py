"""Tests for sweep-line URL rule matching against a reference that checks every rule on every URL."""

import random
import re

from pyspark.sql.functions import lit

from starwharf.llm import queries
from starwharf.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import PAGES_SCHEMA, write_corpus_dataset, ascii_lower, stored
from tests.support import assert_same_rows, create_dataframe, rows


def reference_url_verdict(page_id, url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(
        matching_rules, default=("allow" if host else "block", None)
    )
    return page_id, host, path, rule, verdict


def test_crawl_rule_verdicts_match_reference(spark, data_root, tmp_path):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "http://",
            "http://example.org",
            "x://ORG/?a://b",
        ),
        *(
            "http://notexample.org/es/",
            "http://A.Example.ORG/en/10#/es/",
            "http://a.org?/es/",
        ),
        *("http://example.org/ES/", "http://a.com/de", "http://É.com/de/\U0010ffff\n"),
        "http://" + "a." * 50_000 + "com/fr/" + "x" * 100_000,
    ]
    pages = stored(data_root / "sf0.01", "pages", "page_id", "url")
    pages += [*enumerate(urls, 9000), pages[0], (None, pages[1][1])]
    result = queries.url_verdicts(spark, write_corpus_dataset(tmp_path, pages=pages))
    assert_same_rows(
        result.collect(),
        [reference_url_verdict(*page, queries.CRAWL_RULES) for page in pages],
    )


def test_deeply_nested_rules_match_reference_across_range_partitions(
    settings, no_broadcast
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.shuffle.partitions", 17)
    rng = random.Random(3)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "ab", "a-b"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("a/é", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ]
    pages = [(n, "http://" + "".join(generate_host_and_path(6))) for n in range(2000)]
    pages += [(n, "http://a.a/aaa") for n in range(2000, 3000)]
    result = apply_url_rules(
        create_dataframe(PAGES_SCHEMA, pages), create_dataframe(RULE_SCHEMA, rules)
    ).drop("url")
    assert_same_rows(
        result.collect(), [reference_url_verdict(*page, rules) for page in pages]
    )


def test_ports_and_credentials_cannot_bypass_rules_and_invalid_rules_are_ignored():
    # These are dummy credentials.
    urls = [
        "http://me:pw@a.org:80/x",
        "http://a.org./",
        "http://a.org",
        "http://b.org/",
    ]
    conflicting_columns = dict.fromkeys(["Host", "best", "key"], lit(1))
    pages_df = create_dataframe(PAGES_SCHEMA, enumerate(urls)).withColumns(
        conflicting_columns
    )
    rules = [("block", "A.org", None), ("block", None, "/"), ("maybe", "b.org", "/")]
    result = apply_url_rules(pages_df, create_dataframe(RULE_SCHEMA, rules))
    assert result.columns == [
        "page_id",
        "url",
        "best",
        "key",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    expected = [
        (0, None, "block"),
        (1, None, "block"),
        (2, "a.org", "block"),
        (3, None, "allow"),
    ]
    assert rows(result, "page_id", "rule", "verdict") == expected


def test_empty_rules_fall_back_to_default_verdict():
    result = apply_url_rules(
        create_dataframe(PAGES_SCHEMA, [(1, "http://a.org/")]),
        create_dataframe(RULE_SCHEMA, []),
        "block",
    )
    assert rows(result, "rule", "verdict") == [(None, "block")]
