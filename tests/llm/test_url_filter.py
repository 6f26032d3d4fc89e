"""Compare the prefix join and URL filter with brute-force matching on synthetic data."""

import random

from tests.llm.support import (
    assert_no_python_or_cross_join,
    tiny_batches,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm.prefix_join import join_on_prefix
from threadtally.llm.url_filter import apply_url_rules

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def test_prefix_join_matches_all_nested_prefixes(spark):
    prefixes = [
        "",
        "b",
        "b\U0010ffff",
        "é",
        "é",
        None,
        *("a" * n for n in range(1, 150, 2)),
    ]
    keys = [
        "",
        "a",
        "ab",
        "a" * 100,
        "a" * 200,
        "b\U0010ffff\U0010ffffz",
        "c",
        "éé",
        *["b"] * 40,
    ]
    with tiny_batches(spark):
        joined_df = join_on_prefix(
            create_df(spark, "key STRING", [(key,) for key in [*keys, None]]),
            create_df(spark, "prefix STRING", [(prefix,) for prefix in prefixes]),
        )
        expected = [
            (k, p) for k in keys for p in set(prefixes) - {None} if k.startswith(p)
        ]
        assert_same_rows(collect_tuples(joined_df), expected)
    assert_no_python_or_cross_join(joined_df)


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_segments):
        labels = rng.choices(["a", "ab", "b", "a-b"], k=rng.randint(1, max_segments))
        path_segments = rng.choices(["/x", "/xy", "/"], k=rng.randint(0, max_segments))
        return ".".join(labels), "".join(path_segments)

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(400)):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append(
            (f"https://{host.upper()}{path}?to=/x#y", host, path, rule, verdict)
        )
    pages_df = create_df(spark, "url STRING", [row[:1] for row in expected])
    with tiny_batches(spark):
        verdicts_df = apply_url_rules(
            pages_df, create_df(spark, RULES_SCHEMA, rules), default="block"
        )
        assert_same_rows(collect_tuples(verdicts_df), expected)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("NET", None, "allow"),
        ("net", "", "block"),
        (None, "/", "block"),
        ("org", "", None),
    ]
    long_path = "/x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        ("x://planet/", "planet", "/", None, "allow"),
        ("x://É.Org", "É.org", "", None, "allow"),
        *[(f"x://a.net{long_path}", "a.net", long_path, "net", "block")] * 2,
    ]
    pages_df = create_df(
        spark, "url STRING, verdict INT, host INT", [(row[0], 1, 1) for row in expected]
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df), create_df(spark, RULES_SCHEMA, rules)
    ).filter("key = 'mine'")
    assert_same_rows(
        collect_tuples(verdicts_df.select("url", "host", "path", "rule", "verdict")),
        expected,
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    verdicts_df = apply_url_rules(
        create_df(spark, "url STRING", [("x://a/b",)]),
        create_df(spark, RULES_SCHEMA, []),
    )
    assert collect_tuples(verdicts_df) == [("x://a/b", "a", "/b", None, "allow")]
