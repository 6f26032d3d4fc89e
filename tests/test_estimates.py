"""Test that approximate results stay within their error bounds of the exact values."""

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from tests.support import (
    DAY,
    SUNDAY_UTC,
    WEEK,
    make_comment,
    day,
    submission,
    collect_tuples,
    get_week_start,
    write_tables,
)
from threadtally.intervals import Interval
from threadtally.plans.estimates.distinct_counts import (
    approx_distinct_authors,
    approx_vocabulary_growth,
    estimate_distinct_authors,
)
from threadtally.plans.estimates.distributions import (
    approx_engagement_quantiles,
    approx_heavy_terms,
)


@pytest.fixture(scope="module")
def lake():
    """Generate two weeks of synthetic posts whose cardinality exceeds every sketch's capacity."""
    rng = random.Random(6)
    words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(30_000)]
    zipf_words = rng.choices(words, [1 / rank for rank in range(1, 30_001)], k=160_000)

    def random_fields():
        created = SUNDAY_UTC + rng.randrange(2 * WEEK)
        return {"created_utc": created, "author": rng.choice(words)}

    return {
        "lake_comments": [
            make_comment(str(n), body=" ".join(zipf_words[n::8_000]), **random_fields())
            for n in range(8_000)
        ],
        "lake_submissions": [
            submission(
                str(n), num_comments=int(100 * rng.paretovariate(1)), **random_fields()
            )
            for n in range(30_000)
        ],
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, lake):
    """Write the posts, plus duplicates and a subreddit whose rows must all be excluded."""
    missing_authors = [
        (f"odd{n}", author) for n, author in enumerate([None, "", "[deleted]"])
    ]
    bot = {"author": "AutoModerator", "subreddit": "odd"}
    excluded_rows = {
        "lake_comments": [
            make_comment("bot", **bot),
            *[
                make_comment(key, body=None, author=name, subreddit="odd")
                for key, name in missing_authors
            ],
        ],
        "lake_submissions": [
            submission("bot", **bot),
            submission("odd0", author=None, num_comments=None, subreddit="odd"),
            submission("odd1", author="", num_comments=-1, subreddit="odd"),
        ],
    }
    tables = {
        name: rows + rows[:500] + excluded_rows[name] for name, rows in lake.items()
    }
    return write_tables(tmp_path_factory.mktemp("estimates"), **tables)


@pytest.fixture(scope="module")
def weekly_terms(lake):
    counts = defaultdict(Counter)
    for row in lake["lake_comments"]:
        words = row["body"].split()
        counts[row["file_week"]].update([*words, *map("_".join, zip(words, words[1:]))])
    return counts


def test_estimates_distinct_authors_per_grain_and_date_range(
    spark, data_dir, lake, warehouse
):
    authors_by_period = defaultdict(set)
    for row in lake["lake_comments"] + lake["lake_submissions"]:
        date = day((row["created_utc"] - SUNDAY_UTC) // DAY)
        for period in [
            ("day", date),
            ("week", get_week_start(row["created_utc"])),
            ("all", day(0)),
        ]:
            authors_by_period[period].add(row["author"])

    rows = collect_tuples(approx_distinct_authors(spark, data_dir, warehouse))
    exact = {period: len(authors) for period, authors in authors_by_period.items()}
    assert {row[1:3]: row[3] for row in rows} == pytest.approx(exact, rel=0.05)

    weekend = estimate_distinct_authors(
        warehouse, Interval.parse("2022-03-12", "2022-03-14")
    ).first()
    weekend_authors = (
        authors_by_period["day", day(6)] | authors_by_period["day", day(7)]
    )
    assert weekend.people == pytest.approx(len(weekend_authors), rel=0.05)


def test_vocabulary_growth(spark, data_dir, weekly_terms):
    rows = sorted(approx_vocabulary_growth(spark, data_dir).collect())
    assert [row.week_start for row in rows] == sorted(weekly_terms)
    cumulative_terms = set()
    for row in rows:
        cumulative_terms |= weekly_terms[row.week_start].keys()
        assert row.week_terms == pytest.approx(
            len(weekly_terms[row.week_start]), rel=0.05
        )
        assert row.terms_so_far == pytest.approx(len(cumulative_terms), rel=0.05)


def test_finds_all_heavy_hitters_and_excludes_rare_terms(spark, data_dir, weekly_terms):
    rows = approx_heavy_terms(spark, data_dir).collect()
    for week, counts in weekly_terms.items():
        found, total = {
            row.word: row for row in rows if row.week_start == week
        }, counts.total()
        assert found.keys() >= {
            word for word, count in counts.items() if count >= total / 1_000
        }
        for word, row in found.items():
            assert row.week_total == total
            assert abs(row.estimate - counts[word]) <= total / 2_000 <= counts[word]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, lake):
    rows = approx_engagement_quantiles(spark, data_dir).collect()
    assert len(rows) == 2
    for row in rows:
        posts = [
            post
            for post in lake["lake_submissions"]
            if post["file_week"] == row.week_start
        ]
        values = sorted(post["num_comments"] for post in posts)
        n = len(posts)
        assert (row.posts, row.max_comments) == (n, values[-1])
        for q, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert (
                estimate
                in values[math.floor((q - 0.005) * n) - 1 : math.ceil((q + 0.005) * n)]
            )
