"""Compare queries with hand-computed results on synthetic rows covering ties, nulls and boundaries."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    DAY,
    HOUR,
    SUNDAY,
    WEEK,
    make_api_post,
    assert_same_rows,
    make_comment,
    day,
    line,
    make_api_page,
    make_api_pull,
    make_wordcount_rows,
    submission,
    collect_tuples,
    write_tables,
)
from tests.support import SUNDAY_UTC as T
from threadtally.catalog import QUERIES
from threadtally.modes import COUNTERS

S, BOT = "stocks", "AutoModerator"
LEXICON = {
    "lemma_forms": [{"form": "stocks", "lemma": "stock"}],
    "stop_words": [{"word": "The"}],
}
CASES = {}


def register_case(name, expected, **tables):
    CASES[name] = tables, expected


def make_submissions(*titles, at=T):
    return [submission(f"{at}x{n}", at, title) for n, title in enumerate(titles)]


def make_comments(*bodies):
    return [make_comment(str(n), T, body) for n, body in enumerate(bodies)]


def posts(post_ids):
    return [make_api_post(post_id, T + int(post_id, 36)) for post_id in post_ids]


def make_fact(post_id, **fields):
    return submission(post_id, **fields) | {"submission_date": SUNDAY}


# Data collection

register_case(
    "ingest_watermark",
    [
        (S, "submission", "100", 1296, T + 9, T + 8, 2),
        (S, "comment", "7", 7, T, T - 1, 1),
    ],
    lake_submissions=[
        submission("zz", T + 9),
        *[submission("100")] * 2,
        submission("Z!", T + 99),
    ],
    lake_comments=[make_comment("007")],
)
register_case(
    "keyset_page",
    [
        (S, 1, "zz", T + 1, None, "ann", T + 4),
        (S, 2, "100", T + 1, "stock", "ann", T + 4),
        (S, 3, "b", T + 5, "stock", BOT, T + 4),
    ],
    lake_submissions=[
        submission("a", T),
        submission("100", T + 1),
        submission("zz", T + 1, None),
        submission("b", T + 5, author=BOT),
    ],
)
register_case(
    "order_by_base36_id",
    [
        ("zz", S, T + 5, 1295, 1, False),
        ("100", S, T, 1296, 2, True),
        ("101", S, T + 5, 1297, 3, False),
        ("z!1", S, T + 9, None, None, None),
    ],
    lake_submissions=list(
        map(submission, ["zz", "100", "101", "z!1"], [T + 5, T, T + 5, T + 9])
    ),
)
PULLS = {
    "api_pulls": [
        make_api_pull(1),
        make_api_pull(2, subreddit="bonds"),
        make_api_pull(
            3,
            interval_start="2022-03-06T05:30:00+05:30",
            interval_end="2022-03-07T00:00:00Z",
        ),
        make_api_pull(4, interval_start="2022-02-30T00:00:00Z"),
    ],
    "api_pages": [
        make_api_page(1, 1, posts("ca")),
        make_api_page(2, 1, posts("z"), status_code=500),
        make_api_page(3, 1, posts("cbd")),
        make_api_page(4, 2, posts("a")),
        make_api_page(5, 2, []),
    ],
}
register_case(
    "new_since_watermark",
    [(1, 12, "c", 1, 0), (1, 10, "a", 1, 0), (1, 13, "d", 3, 12), (2, 10, "a", 4, 0)],
    **PULLS,
)
register_case("posts_lost_to_watermark", [(1, 11, "b", 3, 12)], **PULLS)
register_case(
    "pull_audit",
    [
        (1, S, "submission", 3, 1, 5, 4, False),
        (2, "bonds", "submission", 2, 0, 1, 1, True),
        (3, S, "submission", 0, 0, 0, 0, False),
        (4, S, "submission", 0, 0, 0, 0, False),
    ],
    **PULLS,
)
register_case(
    "refetch_plan",
    [
        (S, "submission", T, T + WEEK, 1, T + 12),
        (S, "submission", T, T + DAY, 1, T - 1),
    ],
    **PULLS,
)
register_case(
    "interval_bounds",
    [
        (1, T, T + WEEK, day(0), day(6), True, 2),
        (2, T, T + WEEK, day(0), day(6), True, 0),
        (3, T, T + DAY, day(0), day(0), False, 1),
        (4, None, T + WEEK, None, None, None, None),
    ],
    lake_submissions=list(map(submission, "aabc", [T, T, T + DAY, T + WEEK])),
    **PULLS,
)

# Archives

register_case(
    "captures_from_archive",
    [
        ("a", "new", "ann", T, 1, 0, S, SUNDAY, 5, "News"),
        ("a", None, "ann", T, 1, 0, S, SUNDAY, T + 8 * WEEK, None),
    ],
    archive_lines=[
        line(1, make_api_post("a", title="old", retrieved_on=5)),
        line(
            2, make_api_post("a", title="new", retrieved_utc=5, link_flair_text="News")
        ),
        line(3, make_api_post("a", title=None)),
        line(4, make_api_post("A")),
    ],
)
VALIDATION_CASES = [
    (make_api_post("a"), "superseded", None),
    (make_api_post("a", T + WEEK - 1, title=None), "ok", None),
    (json.dumps(make_api_post("a")) * 2, "not_an_object", None),
    (dict.fromkeys(["id", "created_utc", *COUNTERS]), "missing_key", "author,title"),
    (make_api_post("a" * 13), "bad_id", None),
    (make_api_post("a", str(T)), "bad_time", None),
    (make_api_post("b", T + WEEK), "outside_week", None),
    (json.dumps(make_api_post("c"))[:-1] + ', "media": {"k": 1, "k": 1}}', "ok", None),
]
register_case(
    "validate_archive_lines",
    [
        (n, S, "submission", SUNDAY, verdict, missing_keys)
        for n, (_, verdict, missing_keys) in enumerate(VALIDATION_CASES)
    ],
    archive_lines=[line(n, post) for n, (post, *_) in enumerate(VALIDATION_CASES)],
)
register_case(
    "archive_field_profile",
    [
        ("submission", SUNDAY, "a", "number", 2, 0.5),
        ("submission", SUNDAY, "a", "string", 1, 0.25),
        ("submission", SUNDAY, "A", "null", 1, 0.25),
    ],
    archive_lines=list(
        map(
            line,
            range(5),
            ['{"a": 1, "A": null}', '{"a": "1"}', "{}", "[1]", '{"a": 2.5}'],
        )
    ),
)
GOLD_AWARD = {"name": "Gold", "count": 2, "coin_price": 10}
register_case(
    "award_breakdown",
    [(S, "submission", "Gold", 1, 6, 40)],
    archive_lines=[
        line(
            1,
            make_api_post(
                "a",
                all_awardings=[
                    GOLD_AWARD,
                    GOLD_AWARD,
                    GOLD_AWARD | {"coin_price": "10"},
                ],
            ),
        ),
        line(2, make_api_post("b", all_awardings=[GOLD_AWARD])),
        line(
            3,
            make_api_post(
                "b",
                all_awardings=[GOLD_AWARD | {"count": 0}, GOLD_AWARD | {"name": None}],
            ),
        ),
        line(4, make_api_post("c", all_awardings=None)),
    ],
)
register_case(
    "ingest_comments_to_lake",
    [(S, day(-7), "a", None, T - 1, "é\n", None), (S, day(0), "b", "ann", T, "", 0)],
    archive_lines=[
        line(n, post, post_mode="comment")
        for n, post in enumerate(
            [
                make_api_post("a"),
                make_api_post(
                    "a", T - 1, author=None, body="é\n", total_awards_received="1"
                ),
                make_api_post("b", body=""),
                make_api_post("b", T + 0.5),
            ]
        )
    ],
)

# Word counts and text processing

register_case(
    "comment_wordcount_by_date",
    [
        *[(S, word, 1, day(n)) for word in ("stock", "stock_up") for n in (0, 1, 6)],
        *[(S, "up", count, day(n)) for n, count in [(0, 1), (1, 1), (6, 2)]],
    ],
    lake_comments=[
        make_comment("a", T, "stocks\nthe up"),
        make_comment("b", T + WEEK - 1, "stock up up"),
        make_comment("c", T + WEEK - 1, "Stock, up!"),
        make_comment("d", T + DAY, "Stock, up!", author=None),
        make_comment("e", T + WEEK, "stock up"),
        make_comment("f", T, None),
    ],
)
register_case(
    "union_daily_counts",
    [(S, SUNDAY, "a", 3, 4, 7), (S, SUNDAY, "b", 0, 3, 3)],
    lake_submissions=make_submissions("a b", "b c a", "a d"),
    lake_comments=make_comments("a x b", "b y a a", "a z b"),
)
register_case(
    "comment_trigram_counts",
    [(S, SUNDAY, "a_b_c", 3, 4)],
    lake_comments=make_comments(
        "a b c a b c", "a the b\nc", *["x a b c"] * 3, "a b", None
    ),
)
register_case(
    "bigram_collocations",
    [(S, "a", "b", 3, 3 * 5 / (3 * 4))],
    lake_submissions=make_submissions("a b a b", "a the b", "a the b", "c b", None),
)
register_case(
    "word_cooccurrence",
    [(S, "a", "b", 3, 4, 3, 0.75)],
    lake_submissions=make_submissions("a b a", "b c a", "b a", "a c", "a c"),
)
register_case(
    "dedupe_titles",
    [
        ("zz", S, day(0), day(0), "x", None, 2),
        ("b", S, day(7), day(7), "x", "ann", 1),
        ("c", S, day(0), day(0), None, "ann", 1),
        ("d", S, day(0), day(0), "", "ann", 1),
    ],
    lake_submissions=[
        submission("1", T, "x", author=BOT),
        submission("100", T + 1, "x"),
        submission("zz", T + 1, "x", author=None),
        submission("b", T + WEEK, "x"),
        submission("c", T, None),
        submission("d", T, ""),
    ],
)
register_case(
    "title_filter_funnel",
    [(S, SUNDAY, 7, 6, 5, 3, 1, 2)],
    lake_submissions=[
        *make_submissions("stocks up", "stocks up", "the", None, None),
        *[submission("a", author=BOT)] * 2,
    ],
)
register_case(
    "lemma_dictionary_gaps",
    [("moon", 3, 4, 2, day(0))],
    lake_submissions=[
        submission("a", T + DAY, "Moon moon stocks stock the"),
        submission("b", T + DAY, "moon stocks stock the rare", subreddit="bonds"),
    ],
    lake_comments=[make_comment("a", T + DAY - 1, "moon! stocks stock the rare rare")],
)
BAG_OF_WORDS_POSTS = list(
    map(submission, "abc", [T, T + DAY, T + 2 * DAY], ["b a b", "b a b", None])
)
register_case(
    "daily_term_counts",
    [(S, SUNDAY, *term) for term in [("a", 1), ("a_b", 1), ("b", 2), ("b_a", 1)]],
    lake_submissions=BAG_OF_WORDS_POSTS,
)
register_case(
    "daily_term_bag",
    [(S, day(0), 1, 5, ["a", "a_b", "b", "b", "b_a"]), (S, day(2), 1, 0, [])],
    lake_submissions=BAG_OF_WORDS_POSTS,
)
register_case(
    "previous_vocabulary_coverage",
    [(S, day(0), 3, 0, 0.0, 1), (S, day(7), 5, 1, 0.2, 1), (S, day(21), 1, 0, 0.0, 0)],
    lake_submissions=[
        *make_submissions("a", "A", "a!", at=T + WEEK - 1),
        *make_submissions("a b", "b", "B", at=T + WEEK),
        *make_submissions("b", at=T + 3 * WEEK),
    ],
)

# Loads

register_case(
    "purge_deleted_content",
    [
        *[("lake_submissions", S, "a", 1, "[deleted]", "x", True)] * 2,
        ("lake_submissions", S, "a", 2, "[deleted]", "[removed]", False),
        ("stored_facts", "bonds", "a", None, "[deleted]", "stock", True),
        ("lake_comments", S, "a", 1, "[deleted]", "[removed]", True),
        ("lake_comments", S, "a", 2, "ann", "[removed]", False),
    ],
    lake_submissions=[
        *[submission("a", T, "x", author=None, retrieved_utc=1)] * 2,
        submission("a", T, "[removed]", author="[deleted]", retrieved_utc=2),
    ],
    lake_comments=[
        make_comment("a", T, None, author="[deleted]", retrieved_utc=1),
        make_comment("a", T, "[removed]", retrieved_utc=2),
    ],
    stored_facts=[make_fact("a", subreddit="bonds")],
)
register_case(
    "rerun_stated_weeks",
    [
        ("facts", "bonds", day(0), "kept", 0),
        ("facts", "bonds", day(13), "a", None),
        ("wordcounts", S, day(7), "old", 1),
    ],
    lake_submissions=[
        submission("a", T + 2 * WEEK - 1, subreddit="bonds", num_comments=None),
        submission("stray", T + WEEK - 1, subreddit="bonds", file_week=day(7)),
    ],
    stored_facts=[make_fact("gone"), make_fact("kept", subreddit="bonds")],
    stored_wordcounts=make_wordcount_rows(old={6: 1, 7: 1})
    + make_wordcount_rows("bonds", old={7: 1}),
)

# Data quality

register_case(
    "post_change_history",
    [
        ("a", 1, "x", "ann", 0, 0, 1, 3, 2),
        ("a", 2, None, "ann", 0, 0, 3, 5, 2),
        ("a", 3, "x", "ann", 0, 0, 5, None, 1),
    ],
    lake_submissions=[
        submission("a", T, title, retrieved_utc=retrieved_utc)
        for retrieved_utc, title in [
            (1, "x"),
            (1, "x"),
            (2, "x"),
            (3, None),
            (4, None),
            (5, "x"),
        ]
    ],
)
register_case(
    "reconcile_lake_and_facts",
    [(S, SUNDAY, 3, 4, 1, 1, 1, 1)],
    lake_submissions=[submission("a", title=None), submission("b"), submission("c")],
    stored_facts=[
        *[make_fact("a", title=None)] * 2,
        make_fact("b", num_comments=9),
        make_fact("z"),
    ],
)
register_case(
    "reconcile_wordcounts",
    [(S, day(0), 1, 1, 1, 1), (S, day(6), 0, 0, 0, 1)],
    lake_submissions=make_submissions("a b", "A b", "a B"),
    stored_wordcounts=make_wordcount_rows(
        a={0: 3}, b={0: 1}, z={-1: 1, 0: 1, 6: 1, 7: 1}
    )
    + make_wordcount_rows(b={0: 2})
    + make_wordcount_rows("bonds", z={0: 1}),
)
register_case(
    "lake_quality_checks",
    [
        ("submission", S, SUNDAY, 5, 1, 1, 1, 1, 1, 1, False),
        ("comment", S, SUNDAY, 1, 0, 0, 0, 0, 0, 0, True),
    ],
    lake_submissions=[
        *[submission("a")] * 2,
        submission("b", T, "", author=None),
        submission("c", T, " ", author="[deleted]", num_comments=-1),
        submission("d", T + WEEK, file_week=SUNDAY, retrieved_utc=T),
    ],
    lake_comments=[make_comment("a", T + WEEK - 1, retrieved_utc=T + WEEK - 1)],
)
register_case(
    "late_arrival_report",
    [("submission", S, SUNDAY, 4, 1, 10, WEEK, True)],
    lake_submissions=[
        submission(post_id, retrieved_utc=T + lag)
        for post_id, lag in zip("aabcd", [-5, 2 * WEEK, 10, WEEK - 1, WEEK])
    ],
)
register_case(
    "collection_gaps",
    [
        ("comment", S, T + 21_600, T + 43_201, 21_601, 0),
        ("comment", S, T + 43_201, T + 3 * DAY, 3 * DAY - 43_201, 2),
    ],
    lake_comments=[
        make_comment("a", T + offset) for offset in (0, 21_600, 21_600, 43_201, 3 * DAY)
    ],
)

# Trends

register_case(
    "top_terms_by_day",
    [
        (S, SUNDAY, "pair", 1, "a_b", 4, 1.0),
        (S, SUNDAY, "word", 1, "k", 2, 2 / 12),
        *[
            (S, SUNDAY, "word", rank, word, 1, 1 / 12)
            for rank, word in enumerate("abcdefghi", 2)
        ],
    ],
    stored_wordcounts=make_wordcount_rows(**{word: {0: 1} for word in "abcdefghijk"})
    + make_wordcount_rows(k={0: 2}, a_b={0: 4}, y_z={0: 0}),
)
register_case(
    "trending_terms",
    [
        (S, day(7), *term, 2.0)
        for term in [(1, "z", 3, 1), (2, "b", 1, 0), (3, "d", 1, 0)]
    ],
    stored_wordcounts=make_wordcount_rows(
        z={6: 1, 7: 3}, b={13: 1}, c={0: 5, 7: 5}, d={7: 1}, e={21: 9}
    ),
)
register_case(
    "distinctive_terms",
    [(S, 1, "a", 2, 1, 2 * math.log(2)), (S, 2, "b", 2, 1, 2 * math.log(2))],
    stored_wordcounts=make_wordcount_rows(all={0: 9}, a={0: 1, 1: 1}, b={0: 2})
    + make_wordcount_rows(b={0: 1})
    + make_wordcount_rows("bonds", all={0: 1}, a={0: 0}),
)
register_case(
    "weekly_term_drift",
    [(S, day(7), 1, 1, 1, 1 / 3, 0.75)],
    stored_wordcounts=make_wordcount_rows(
        a={6: 1, 7: 1, 21: 1}, b={0: 1, 7: 0}, c={13: 3}
    ),
)
register_case(
    "term_daily_series",
    [
        (S, "a", day(0), 7, 1.0, 7),
        *[(S, "a", day(n), 0, 1.0, 7) for n in range(1, 7)],
        (S, "a", day(7), 14, 2.0, 21),
    ],
    stored_wordcounts=make_wordcount_rows(a={0: 7, 7: 14, 9: 0})
    + make_wordcount_rows(a={0: 3}),
)
ALTERNATING_DAY_COUNTS = dict.fromkeys(range(0, 14, 2), 4)
register_case(
    "term_bursts",
    [(S, "new", day(14), 5, 0.0, 1.0, 5.0), (S, "just", day(14), 8, 2.0, 2.0, 3.0)],
    stored_wordcounts=make_wordcount_rows(early={13: 9}, new={14: 5}, few={14: 4})
    + make_wordcount_rows(
        just=ALTERNATING_DAY_COUNTS | {14: 8}, under=ALTERNATING_DAY_COUNTS | {14: 7}
    ),
)
register_case(
    "term_lifecycle",
    [(S, "a", day(5), day(9), 4, 11, day(6), 4, 3)],
    stored_wordcounts=make_wordcount_rows(
        a={5: 2, 6: 4, 7: 4, 8: 0, 9: 1}, never={0: 0}
    ),
)

# Authors, posts and threads

register_case(
    "activity_rollup",
    [
        ("day", S, SUNDAY, day(0), 1, 0, 1, 2, 0),
        ("day", S, SUNDAY, day(6), 2, 1, 1, 0, 1),
        ("week", S, SUNDAY, None, 3, 1, 1, 2, 1),
        ("subreddit", S, None, None, 3, 1, 1, 2, 1),
        ("all", None, None, None, 3, 1, 1, 2, 1),
    ],
    lake_submissions=[
        submission("a", num_comments=2),
        submission("b", T + WEEK - 1, num_comments=-1, total_awards_received=1),
        submission("c", T + WEEK - 1, author=BOT, num_comments=None),
    ],
)
HOURLY_ACTIVITY = {(1, 0): (3, 0.75, 2.5), (7, 23): (1, 0.25, None)}
register_case(
    "posting_hour_heatmap",
    [
        (S, weekday, hour, *HOURLY_ACTIVITY.get((weekday, hour), (0, 0.0, None)))
        for weekday in range(1, 8)
        for hour in range(24)
    ],
    lake_submissions=[
        submission(post_id, T + offset, num_comments=count)
        for post_id, offset, count in zip(
            "abcd", [0, HOUR - 1, 0, WEEK - 1], [1, 4, -1, None]
        )
    ],
)
register_case(
    "term_engagement",
    [(S, "up", 3, 2.5, 4, 2)],
    lake_submissions=[
        submission("a", T, "up up up up", num_comments=1, total_awards_received=2),
        submission("b", T, "up", num_comments=4, total_awards_received=-1),
        submission("c", T, "up", num_comments=-1, total_awards_received=None),
    ],
)
register_case(
    "cashtag_mentions",
    [(S, SUNDAY, "ABC", 3, 1, 1), (S, SUNDAY, "FIVES", 1, 1, 0)],
    lake_submissions=make_submissions("$abc, $ABC $500 $sixsix a$x $x1 $fives", None),
    lake_comments=make_comments("($abc)"),
)
register_case(
    "author_leaderboard",
    [
        (S, 1, "zed", 1, 1, 0, 2, 0.4),
        (S, 2, "cy", 0, 1, 1, 1, 0.2),
        (S, 3, "Dee", 1, 0, 0, 1, 0.2),
        (S, 4, "ann", 1, 0, 0, 1, 0.2),
    ],
    lake_submissions=[
        submission(str(n), author=author)
        for n, author in enumerate(["zed", "ann", "Dee", "[deleted]", None, BOT])
    ],
    lake_comments=[
        make_comment("0", T + DAY, author="zed", total_awards_received=-1),
        make_comment("1", author="cy", total_awards_received=1),
    ],
)
register_case(
    "author_retention",
    [(S, day(0), 0, 2, 2, 1.0), (S, day(0), 2, 1, 2, 0.5), (S, day(7), 0, 1, 1, 1.0)],
    lake_submissions=[
        submission("a"),
        submission("b", T + WEEK - 1, author="bob"),
        submission("c", T + WEEK, author="cy"),
        submission("d", author=None),
    ],
    lake_comments=[make_comment("a", T + 2 * WEEK), make_comment("b", T + 2 * WEEK)],
)
register_case(
    "subreddit_audience_overlap",
    [
        ("a", 1, "b", 2, 1, 1, 0.5),
        ("a", 2, "c", 2, 1, 1, 0.5),
        ("b", 1, "a", 1, 2, 1, 0.5),
        ("c", 1, "a", 1, 2, 1, 0.5),
    ],
    lake_comments=[
        make_comment(str(n), subreddit=subreddit, author=author)
        for n, (subreddit, author) in enumerate(zip("aaabcad", [*"xxyyx", BOT, BOT]))
    ],
)
LEADERBOARD_POSTS = [("zz", 5, 0), ("100", 5, 0), ("a", 5, None), ("b", None, 9)]
register_case(
    "top_posts_by_week",
    [
        (S, SUNDAY, n, post[0], "stock", "ann", *post[1:])
        for n, post in enumerate(LEADERBOARD_POSTS, 1)
    ],
    lake_submissions=[
        *(
            submission(post_id, num_comments=count, total_awards_received=awards)
            for post_id, count, awards in LEADERBOARD_POSTS
        ),
        submission("b", num_comments=99, retrieved_utc=T),
    ],
)
register_case(
    "repeated_titles",
    [("x", 3, 2, 2, 1, "zz", "bonds", T, T + WEEK)],
    lake_submissions=[
        submission("100", T, "x"),
        submission("zz", T, "x", subreddit="bonds", author=None),
        submission("b", T + WEEK, "x"),
        *make_submissions("X", "", "", None, None),
    ],
)
register_case(
    "thread_activity",
    [("a", S, 0, 2, 1, 1, -10, 20), ("b", S, None, 0, 0, 0, None, None)],
    lake_submissions=[submission("a", T + 10), submission("b", num_comments=None)],
    lake_comments=[
        make_comment("c", subreddit="bonds"),
        make_comment("d", T + 30, parent_id=None, author="[deleted]"),
        make_comment("e", link_id="t1_b"),
    ],
)

# Graphs

PARENT_IDS = {
    "c": "t3_a",
    "d": "t1_c",
    "e": "t1_d",
    "f": "t1_gone",
    "g": None,
    "x": "t1_x",
}
register_case(
    "comment_thread_depth",
    [
        *[
            (post_id, "t3_a", "c", depth, 3, True)
            for depth, post_id in enumerate("cde")
        ],
        *[(post_id, "t3_a", post_id, 0, 1, False) for post_id in "fg"],
        ("x", "t3_a", None, None, None, False),
    ],
    lake_comments=[
        make_comment(post_id, parent_id=parent)
        for post_id, parent in PARENT_IDS.items()
    ],
)
# Only Bob has outgoing edges, so each PageRank iteration updates his score b to 0.5 - 0.425 * b.
BOB_PAGERANK = 0.5 / 1.425 + (0.5 - 0.5 / 1.425) * 0.425**20
register_case(
    "author_reply_rank",
    [("ann", 0, 2, 1 - BOB_PAGERANK), ("bob", 2, 0, BOB_PAGERANK)],
    lake_comments=[
        make_comment(str(n), author=author, parent_id="t1_0")
        for n, author in enumerate(["ann", "ann", "bob", "bob", None])
    ],
)
# In a three-word path graph, each iteration updates the middle node's score b to 2.7 - 0.85 * b.
MIDDLE_NODE_PAGERANK = 2.7 / 1.85 + (1 - 2.7 / 1.85) * 0.85**20
register_case(
    "keyword_graph_rank",
    [
        (S, "a", 1, (3 - MIDDLE_NODE_PAGERANK) / 2),
        (S, "b", 2, MIDDLE_NODE_PAGERANK),
        (S, "c", 1, (3 - MIDDLE_NODE_PAGERANK) / 2),
    ],
    lake_submissions=make_submissions("a b b the c", "a b b the c", "alone", None),
)
COOCCURRENCE_TEXT_COUNTS = {
    "b a": 3,
    "b c": 3,
    "c d": 2,
    "x y": 3,
    "x": 27,
    "p q": 3,
    "p": 28,
}
register_case(
    "word_clusters",
    [*[(S, word, "a", 3) for word in "abc"], *[(S, word, "x", 2) for word in "xy"]],
    lake_submissions=make_submissions(
        *(
            f"{text} {n}"
            for text, count in COOCCURRENCE_TEXT_COUNTS.items()
            for n in range(count)
        )
    ),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, keyed by name. The jobs are small, so run them concurrently."""

    def run_case(name, data_dir):
        return collect_tuples(
            QUERIES[name](spark, write_tables(data_dir, **LEXICON, **CASES[name][0]))
        )

    items = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
