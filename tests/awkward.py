"""Small input tables of edge-case rows. All posts and data corruption are synthetic.

Besides nulls, duplicates and unusual text, the rows violate common invariants: snapshots of a post
may differ in subreddit or creation time, replies form cycles, and subreddit names aren't path-safe.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from tests.support import (
    DAY,
    HOUR,
    SUNDAY_UTC,
    WEEK,
    make_api_post,
    make_comment,
    day,
    line,
    submission,
    get_week_start,
)
from threadtally.modes import MODES

SUBREDDITS = ["stocks"] * 6 + ["Stocks", "007", "it's a/b=${c}%20", ""]
AUTHORS = [
    "ann",
    "Ann",
    "bob",
    "cy",
    "automoderator",
    "xAutoModerator",
    "[deleted]",
    "",
    None,
]
COUNTERS = [0, 0, 1, 2, 7, 3_000_000_000, -1, None]
WORDS = (
    "stock Stocks market markets, the THE falls fell me ETFs don't $ab $AB,$cd a$ef $toolong $500"
    " 2022 café cafe\u0301 АКЦИИ 株価 🚀 𝐀x ＢＵＹ no\u00a0break"
).split(" ")
PHRASES = ["stock market fell", "Stocks and the markets fell"]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    " edge spaces ",
    'a "quoted", comma',
    '"',
    '""',
    "final backslash\\",
    'backslash\\" quote',
    "line\nfeed\r\nand\rreturn\vtab\fend\n",
    "#hash\u2028separator",
    "stock market",
    "[removed]",
]
BAD_IDS = ["z!1", "ABC", " a", "a\n", "", "zzzzzzzzzzzzz"]
EDGE_IDS = ["0", "a", "0a", "12e3", "zzzzzzzzzzzz"]


def generate_edge_case_tables(seed=20):
    """Generate rows for every input table. The output is deterministic for a given seed."""
    chance = random.Random(seed)
    submissions = _random_snapshots(chance, _random_submission)
    pulls = _random_api_pulls(chance)
    lemmas = {"stocks": "stock", "markets": "market", "falls": "fell", "fell": "fall"}
    lemmas |= {"me": "I", "etfs": "ETF", "Stocks": "equity", "акции": "акция"}
    return {
        "lake_submissions": submissions,
        "lake_comments": _random_snapshots(chance, _random_comment)
        + _make_reply_edge_cases(),
        "archive_lines": [_random_archive_line(chance, index) for index in range(500)],
        "csv_files": [_random_csv_file(chance, index) for index in range(40)],
        "api_pulls": pulls,
        "api_pages": [
            _random_api_page(chance, index, len(pulls)) for index in range(240)
        ],
        "stored_facts": [
            _random_fact(chance, chance.choice(submissions)) for _ in range(200)
        ],
        "stored_wordcounts": [_random_wordcount(chance) for _ in range(900)],
        "schedule_runs": _make_run_attempts(),
        "lemma_forms": [
            {"form": form, "lemma": lemma} for form, lemma in lemmas.items()
        ],
        "stop_words": [
            {"word": word} for word in ["The", "the", "i", "don't", "and", "falls"]
        ],
    }


def _random_id(chance):
    if chance.random() < 0.08:
        return chance.choice(BAD_IDS + EDGE_IDS)
    return np.base_repr(chance.randrange(1_200, 1_400), 36).lower()


def _random_timestamp(chance):
    second = chance.choice(
        [0, 0, 1, 1_800, 1_801, HOUR, HOUR + 1, 7 * HOUR + 1, DAY - 1]
    )
    return (
        SUNDAY_UTC + chance.choice([-1, 0, 0, 1, 6, 7, 7, 8, 13, 22, 42]) * DAY + second
    )


def _random_text(chance):
    if chance.random() < 0.25:
        return chance.choice(TEXTS)
    words = chance.choices([*WORDS, *PHRASES], k=chance.randrange(1, 7))
    return chance.choice([" ", "  ", "\t"]).join(words)


def _random_snapshots(chance, make_row):
    snapshots = {}
    for _ in range(330):
        row = make_row(chance) | {
            "subreddit": chance.choice(SUBREDDITS),
            "author": chance.choice(AUTHORS),
            "total_awards_received": chance.choice(COUNTERS),
        }
        for _ in range(chance.choice([1, 1, 3])):
            retrieved = row["created_utc"] + chance.choice(
                [-5, 1, 60, HOUR, DAY, 12 * DAY]
            )
            week = get_week_start(chance.choice([row["created_utc"]] * 4 + [retrieved]))
            snapshots[row["id"], retrieved] = row | {
                "retrieved_utc": retrieved,
                "file_week": week,
            }
    rows = list(snapshots.values())
    rows += chance.choices(rows, k=30)
    chance.shuffle(rows)
    return rows


def _random_submission(chance):
    fields = {
        "num_comments": chance.choice(COUNTERS),
        "link_flair_text": chance.choice(["News", "Advice", "", None]),
    }
    return submission(
        _random_id(chance), _random_timestamp(chance), _random_text(chance), **fields
    )


def _random_comment(chance):
    link = chance.choice(["t3_", "t3_", "t3_", "t1_"]) + chance.choice(
        [_random_id(chance), "zz"]
    )
    parent = chance.choice(
        [link, None, f"t1_{_random_id(chance)}", f"t1_{_random_id(chance)}"]
    )
    return make_comment(
        _random_id(chance),
        _random_timestamp(chance),
        _random_text(chance),
        link_id=link,
        parent_id=parent,
    )


def _make_reply_edge_cases():
    parents = {"self": "self", "loop1": "loop2", "loop2": "loop1", "tail": "loop1"}
    parents |= {f"deep{n + 1}": f"deep{n}" for n in range(20)}
    return [
        make_comment(child, parent_id=f"t1_{parent}")
        for child, parent in parents.items()
    ]


def _random_api_post(chance):
    awards = [
        {
            "name": chance.choice(["Gold", "Café", None, 5]),
            "count": chance.choice([1, 2, 0, "3", 1.5]),
            "coin_price": chance.choice([100, None, "5"]),
        }
        for _ in range(chance.randrange(4))
    ]
    post = make_api_post(
        chance.choice([_random_id(chance)] * 30 + [1296, None]),
        chance.choice(
            [_random_timestamp(chance)] * 40
            + [None, "1646524800", 1646524800.0, 1646524800000, -1]
        ),
        title=_random_text(chance),
        body=_random_text(chance),
        author=chance.choice(AUTHORS),
        num_comments=chance.choice([*COUNTERS, "12", 1.0, True, 2**70]),
        all_awardings=chance.choice([awards, awards, None, [1, None], "none"]),
        media=chance.choice(
            [None, False, 0.25, {"z": [1, {"b": None, "a": "é"}], "a": {}}]
        ),
    )
    for key in chance.sample(sorted(post), chance.choice([0] * 12 + [1, 3])):
        del post[key]
    return post


def _maybe_corrupt_json(chance, text):
    variants = [
        text[:-1],
        text + text,
        f"{text}]",
        f"{text},1",
        f" {text} ",
        f"[{text}]",
    ]
    return chance.choice([text] * 50 + variants + ["", "null", "{}"])


def _random_archive_line(chance, index):
    return line(
        index * 7 % 503,
        _maybe_corrupt_json(
            chance, json.dumps(_random_api_post(chance), sort_keys=True)
        ),
        subreddit=chance.choice(SUBREDDITS),
        post_mode=chance.choice(["submission"] * 6 + ["comment"] * 3 + ["Comment"]),
        file_week=get_week_start(_random_timestamp(chance)),
    )


def _random_csv_file(chance, file_id):
    mode, buffer = chance.choice(MODES), io.StringIO()
    writer = csv.writer(buffer, lineterminator="\r\n")
    writer.writerow(mode.fields)
    for _ in range(chance.randrange(8)):
        post = _random_api_post(chance)
        writer.writerow(
            [post.get(key) for key in mode.fields] + chance.choice([[]] * 9 + [["x"]])
        )
    content = buffer.getvalue()
    truncated = content[: chance.randrange(len(content))]
    return {
        "file_id": file_id,
        "file_name": f"week{file_id}"
        + chance.choice([".csv"] * 8 + [".CSV", ".csv.tmp"]),
        "subreddit": chance.choice(SUBREDDITS),
        "post_mode": chance.choice([mode.name] * 12 + ["poll"]),
        "file_week": get_week_start(_random_timestamp(chance)),
        "csv_text": chance.choice([content] * 3 + [content[:-2], truncated]),
    }


def _random_api_pulls(chance):
    def format_timestamp(seconds):
        zone = timezone(timedelta(minutes=chance.choice([0, 330, -300])))
        text = datetime.fromtimestamp(seconds, zone).isoformat().replace("+00:00", "Z")
        malformed = [
            "2022-02-30T00:00:00Z",
            "2022-03-06T24:00:00Z",
            text[:19],
            "next sunday",
        ]
        return chance.choice([text] * 40 + malformed)

    starts = [chance.choice([SUNDAY_UTC, _random_timestamp(chance)]) for _ in range(40)]
    return [
        {
            "pull_id": pull_id,
            "subreddit": chance.choice(SUBREDDITS),
            "post_mode": chance.choice(["submission"] * 4 + ["comment"] * 3 + ["poll"]),
            "interval_start": format_timestamp(start),
            "interval_end": format_timestamp(
                start + chance.choice([WEEK, WEEK, 5 * WEEK, HOUR, 0, -DAY])
            ),
            "try_number": 1,
        }
        for pull_id, start in enumerate(starts)
    ]


def _random_api_page(chance, request_id, pull_count):
    posts = [_random_api_post(chance) for _ in range(chance.randrange(9))]
    data = chance.choice([posts] * 6 + [[*posts, *posts, None, 7], None, {"id": "a"}])
    text = _maybe_corrupt_json(chance, json.dumps({"data": data}))
    return {
        "request_id": request_id,
        "pull_id": chance.choice([0, chance.randrange(pull_count + 2)]),
        "after_utc": SUNDAY_UTC,
        "requested_at": datetime(2022, 5, 1, tzinfo=timezone.utc),
        "status_code": chance.choice([200] * 10 + [503, None]),
        "response_text": chance.choice([text] * 20 + [None]),
    }


def _random_fact(chance, snapshot):
    base_fact = snapshot | {
        "submission_date": day((snapshot["created_utc"] - SUNDAY_UTC) // DAY)
    }
    overrides = [
        {"submission_date": day(-20)},
        {"submission_date": day(3)},
        {"num_comments": 99},
    ]
    fact = base_fact | chance.choice([{}] * 5 + overrides)
    # Map the higher ids to a single post id so the lake still has new rows to append.
    return (
        fact if len(fact["id"]) < 3 or fact["id"] in BAD_IDS else fact | {"id": "101"}
    )


def _random_wordcount(chance):
    return {
        "word": chance.choice(
            ["stock", "Stock", "stock ", "a_b", "", chance.choice(WORDS)]
        ),
        "wordcount": chance.choice([1, 1, 2, 2, 3, 5, 0, -4] * 3 + [60]),
        "submission_date": day(chance.choice([*range(-14, 9), 21, 22])),
        "subreddit": chance.choice(SUBREDDITS),
    }


def _make_run_attempts():
    history = [
        ("submission", 0, "success"),
        ("submission", 0, None),
        ("submission", 7, "failed"),
        ("submission", 7, "success"),
        ("comment", 21, "success"),
    ]
    return [
        {
            "attempt_id": n,
            "post_mode": mode,
            "week_start": day(offset),
            "run_state": state,
        }
        | {"try_number": 1}
        for n, (mode, offset, state) in enumerate(history)
    ]
