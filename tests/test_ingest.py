"""Test archive, flat file and lake ingestion against Python's JSON and CSV parsers."""

import csv
import io
import json
import re
from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    SUNDAY,
    SUNDAY_UTC,
    WEEK,
    make_api_post,
    assert_matches_sql,
    assert_same_rows,
    get_data_files,
    day,
    line,
    to_local_path,
    make_api_page,
    make_api_pull,
    read_table,
    run_sql,
    stopped_at,
    collect_tuples,
    get_week_start,
    write_tables,
)
from threadtally.modes import COMMENT, MODES, SUBMISSION
from threadtally.plain_sql import load_plain_sql
from threadtally.plans.collection.pulls import extract_posts_to_archive
from threadtally.plans.ingest.archives import extract_interval
from threadtally.plans.ingest.flat_files import (
    convert_csv_to_parquet,
    csv_type_hazards,
    flatten_archive_to_csv,
)
from threadtally.plans.ingest.lake import (
    InvalidLineError,
    captures_table,
    compact_comment_lake,
    external_week_table,
    ingest_submissions_to_lake,
)
from threadtally.sources.inputs import Inputs


def read_output_lines(warehouse, table):
    files = (to_local_path(warehouse.folder.uri) / table).rglob("part-*")
    return [text.decode() for file in files for text in file.read_bytes().splitlines()]


def read_archived_posts(data_dir):
    pulls = {pull["pull_id"]: pull for pull in read_table(data_dir, "api_pulls")}
    posts = {}
    for page in sorted(
        read_table(data_dir, "api_pages"), key=lambda page: page["request_id"]
    ):
        try:
            pull = pulls[page["pull_id"]]
            start, end = (
                datetime.fromisoformat(pull[f"interval_{n}"]) for n in ("start", "end")
            )
            elements = list(json.loads(page["response_text"])["data"])
        except (KeyError, TypeError, ValueError):
            continue
        if page["status_code"] != 200 or not (start.tzinfo and end.tzinfo):
            continue
        for post in (element for element in elements if isinstance(element, dict)):
            post_id = post.get("id")
            created = post.get("created_utc")
            has_id = isinstance(post_id, str) and re.fullmatch(
                "[0-9a-z]{1,12}", post_id
            )
            if (
                has_id
                and type(created) is int
                and start.timestamp() <= created < end.timestamp()
            ):
                details = (created, get_week_start(created), page["request_id"], post)
                posts.setdefault(
                    (pull["subreddit"], pull["post_mode"], post_id), details
                )
    return posts


def parse_csv_records(file):
    """Return the file's CSV records, skipping the header and stopping at an unclosed quote."""
    records = []
    try:
        records.extend(
            csv.reader(io.StringIO(file["csv_text"], newline=""), strict=True)
        )
    except csv.Error as error:
        assert "unexpected end of data" in str(error)
    return records[1:]


def convert_csv_records(data_dir):
    def parse_int(text):
        return int(text) if re.fullmatch(r"-?\d{1,18}", text) else None

    fields_by_mode = {mode.name: mode.fields for mode in MODES}
    for file in read_table(data_dir, "csv_files"):
        fields = (
            fields_by_mode.get(file["post_mode"])
            if file["file_name"].endswith(".csv")
            else None
        )
        for record in parse_csv_records(file) if fields else []:
            post = dict(zip(fields, record))
            if len(record) == len(fields) and re.fullmatch(
                r"\d{1,10}", post["created_utc"]
            ):
                yield (
                    *[
                        file[key]
                        for key in ("file_id", "subreddit", "post_mode", "file_week")
                    ],
                    post["id"],
                    post.get("title", post.get("body")),
                    post["author"],
                    *[
                        parse_int(post.get(key, ""))
                        for key in ("created_utc", *SUBMISSION.counters)
                    ],
                )


def make_csv_file(file_id, *records, suffix=".csv"):
    partition = {"subreddit": "stocks", "post_mode": "comment", "file_week": SUNDAY}
    text = "\r\n".join([",".join(COMMENT.fields), *records])
    return {
        "file_id": file_id,
        "file_name": f"week{suffix}",
        "csv_text": text,
    } | partition


@pytest.mark.parametrize("data", ["awkward_dir", "larger_sample_dir"])
def test_archive_extraction_is_idempotent(spark, request, data, warehouse):
    data_dir = request.getfixturevalue(data)
    extract_posts_to_archive(spark, data_dir, warehouse)
    rows = collect_tuples(extract_posts_to_archive(spark, data_dir, warehouse))
    expected = read_archived_posts(data_dir)
    assert len(rows) == len(expected) > 20
    assert {row[:3]: (*row[3:6], json.loads(row[6])) for row in rows} == expected

    lines = read_output_lines(warehouse, "archive")
    assert Counter(lines) == Counter(row[6] for row in rows)
    assert all(map(str.isascii, lines))
    assert all(list(post) == sorted(post) for post in map(json.loads, lines))


@pytest.mark.parametrize("data", ["awkward_dir", "larger_sample_dir"])
def test_csv_conversion_is_idempotent_and_matches_python_parser(
    spark, request, data, warehouse
):
    data_dir = request.getfixturevalue(data)
    convert_csv_to_parquet(spark, data_dir, warehouse)
    converted_df = convert_csv_to_parquet(spark, data_dir, warehouse)
    assert_same_rows(collect_tuples(converted_df), list(convert_csv_records(data_dir)))


def test_skipped_files_and_rejected_records_are_quarantined(spark, tmp_path, warehouse):
    # The malformed records are synthetic.
    files = [
        make_csv_file(1, "a,ann,1,hi", "b,ann,x,hi,0", 'c,ann,1,"cut'),
        make_csv_file(2, suffix=".CSV"),
    ]
    convert_csv_to_parquet(
        spark, write_tables(tmp_path / "data", csv_files=files), warehouse
    )
    quarantine_df = spark.table(f"{warehouse.dataset}.csv_quarantine")
    expected = [
        (1, "field_count", "a,ann,1,hi"),
        (1, "bad_time", "b,ann,x,hi,0"),
        (1, "unclosed_quote", 'c,ann,1,"cut'),
        (2, "wrong_suffix", None),
    ]
    assert_same_rows(
        collect_tuples(quarantine_df.select("file_id", "reason", "record")), expected
    )


def test_reports_columns_unsafe_for_schema_inference(spark, tmp_path):
    files = [
        make_csv_file(1, "12e3,,1,hi,n/a", "100,,2,7,0"),
        make_csv_file(2, "a,ann,1,hi,0"),
    ]
    hazards_df = csv_type_hazards(spark, write_tables(tmp_path, csv_files=files)).drop(
        "file_name"
    )
    expected = [
        (1, "id", "DOUBLE", "STRING"),
        (1, "author", "VOID", "STRING"),
        (1, "total_awards_received", "STRING", "BIGINT"),
    ]
    assert_same_rows(collect_tuples(hazards_df), expected)


def test_csv_export_round_trips_post_text(spark, awkward_dir, warehouse):
    flatten_archive_to_csv(spark, awkward_dir, warehouse)
    flattened_df = flatten_archive_to_csv(spark, awkward_dir, warehouse)
    assert_matches_sql(flattened_df, flatten_archive_to_csv, awkward_dir)

    texts = []
    for mode in MODES:
        for path in (to_local_path(warehouse.folder.uri) / f"{mode.name}_csv").rglob(
            "part-*"
        ):
            header, *records = csv.reader(
                io.StringIO(path.read_bytes().decode(), newline="")
            )
            assert tuple(header) == mode.fields
            texts += [record[header.index(mode.text_column)] for record in records]
    assert Counter(texts) == Counter(row.post_text for row in flattened_df.collect())


def test_extract_is_written_verbatim_for_any_utc_offset(spark, awkward_dir, warehouse):
    extract_interval(spark, awkward_dir, warehouse)
    bounds = {"start": "2022-03-13T05:30:00+05:30", "end": "2022-03-19T19:00:00-05:00"}
    posts_df = extract_interval(spark, awkward_dir, warehouse, **bounds)
    assert_matches_sql(posts_df, extract_interval, awkward_dir)
    texts = [row.json_text for row in posts_df.collect()]
    assert Counter(read_output_lines(warehouse, "extracts")) == Counter(texts)


def test_reingest_overwrites_only_its_own_weeks(spark, tmp_path, warehouse):
    first_batch = [
        line(1, make_api_post("a")),
        line(2, make_api_post("b", SUNDAY_UTC + WEEK)),
        line(3, "{"),
    ]
    ingest_submissions_to_lake(
        spark, write_tables(tmp_path / "1", archive_lines=first_batch), warehouse
    )
    quarantine = f"{warehouse.dataset}.submission_quarantine"
    assert collect_tuples(spark.table(quarantine).select("reason", "json_text")) == [
        ("not_an_object", "{")
    ]

    refetched_dir = write_tables(
        tmp_path / "2", archive_lines=[line(4, make_api_post("c"))]
    )
    lake_df = ingest_submissions_to_lake(spark, refetched_dir, warehouse)
    assert_same_rows(
        collect_tuples(lake_df.select("id", "week_start")),
        [("c", day(0)), ("b", day(7))],
    )
    assert spark.table(quarantine).isEmpty()


def test_late_arriving_post_is_upserted_into_its_week(spark, tmp_path, warehouse):
    first_batch = [line(1, make_api_post("a")), line(2, make_api_post("b"))]
    ingest_submissions_to_lake(
        spark, write_tables(tmp_path / "1", archive_lines=first_batch), warehouse
    )
    late_line = line(3, make_api_post("b", title="edited"), file_week=day(7))
    next_week_dir = write_tables(tmp_path / "2", archive_lines=[late_line])
    lake_df = ingest_submissions_to_lake(spark, next_week_dir, warehouse)
    assert_same_rows(
        collect_tuples(lake_df.select("id", "title")), [("a", "stock"), ("b", "edited")]
    )


def test_strict_ingest_fails_before_writing(spark, awkward_dir, warehouse):
    with pytest.raises(InvalidLineError):
        ingest_submissions_to_lake(spark, awkward_dir, warehouse, strict=True)
    assert not get_data_files(warehouse.lake(SUBMISSION))


def test_repointing_external_table_does_not_copy_or_delete_data(
    spark, awkward_dir, warehouse
):
    week_df = external_week_table(spark, awkward_dir, warehouse)
    lake = captures_table(warehouse, SUBMISSION)
    assert all(
        "submission_captures/file_week=2022-03-13" in path
        for path in week_df.inputFiles()
    )
    assert lake.read().count() == len(read_table(awkward_dir, "lake_submissions"))

    missing_week_df = external_week_table(
        spark, awkward_dir, warehouse, weeks=["2021-01-03"]
    )
    assert missing_week_df.isEmpty() and missing_week_df.columns == week_df.columns


def test_interrupted_in_place_compaction_recovers_without_stale_files(
    spark, awkward_dir, warehouse
):
    lake = captures_table(warehouse, COMMENT)
    lake.append(Inputs(spark, awkward_dir).captures(COMMENT))
    with stopped_at("comment_captures"):
        compact_comment_lake(spark, awkward_dir, warehouse)
    compact_comment_lake(spark, awkward_dir, warehouse)

    columns, expected = run_sql(awkward_dir, load_plain_sql(compact_comment_lake))
    parquet_df = (
        spark.read.schema(lake.schema)
        .parquet(lake.folder.uri)
        .fillna("", ["subreddit"])
    )
    assert_same_rows(
        collect_tuples(parquet_df.select(columns[:-1])), [row[:-1] for row in expected]
    )


def test_retry_does_not_duplicate_post_moved_across_week_boundary(
    spark, tmp_path, warehouse
):
    pulls = [make_api_pull(1, interval_end="2022-03-20T00:00:00Z")]
    for created in (SUNDAY_UTC + WEEK - 1, SUNDAY_UTC + WEEK):
        pages = [
            make_api_page(
                1,
                1,
                [make_api_post("a", created), make_api_post(str(created), created)],
            )
        ]
        data_dir = write_tables(
            tmp_path / str(created), api_pulls=pulls, api_pages=pages
        )
        extract_posts_to_archive(spark, data_dir, warehouse)
    archived_df = spark.table(f"{warehouse.dataset}.archive").select("file_week")
    assert sorted(collect_tuples(archived_df)) == [(day(0),), (day(0),), (day(7),)]


def test_duplicate_json_keys_do_not_drop_posts_regardless_of_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    page = make_api_page(
        1, 1, [make_api_post("a"), make_api_post("b", media={"k": 1, "again": 2})]
    )
    page["response_text"] = page["response_text"].replace("again", "k")
    data_dir = write_tables(tmp_path, api_pulls=[make_api_pull(1)], api_pages=[page])
    lines = extract_posts_to_archive(session, data_dir).orderBy("id").collect()
    expected = json.loads(page["response_text"])["data"]
    assert [json.loads(row.json_text) for row in lines] == expected


def test_archive_preserves_lone_surrogates_and_large_integers(spark, tmp_path):
    # The malformed strings are synthetic.
    big_int = 10**42 + 1
    texts = ["x\ud83d", "\ude00\ud83d", "\\\ud83d", "\\ud83d", "🙂"]
    texts += ["\uffffd83d", f"\uffff#{big_int}"]
    values = [
        *texts,
        big_int,
        [-big_int, 1e-7, big_int, 0.5],
        f'", {big_int}]',
        {"\ud83d": big_int, "\\": big_int},
    ]
    posts = [
        make_api_post(f"{index:02}", media=value) for index, value in enumerate(values)
    ]
    unescaped, malformed = make_api_page(
        2, 1, [make_api_post("y", media="MARK#1")]
    ), make_api_page(3, 1, [make_api_post("z")])
    unescaped["response_text"] = unescaped["response_text"].replace("MARK", "\uffff")
    malformed["response_text"] = f"{{{big_int}: 1, {malformed['response_text'][1:]}"
    pages = [make_api_page(1, 1, posts), unescaped, malformed]
    data_dir = write_tables(tmp_path, api_pulls=[make_api_pull(1)], api_pages=pages)
    lines = extract_posts_to_archive(spark, data_dir).orderBy("id").collect()
    expected = [*posts, make_api_post("y", media="\uffff#1")]
    assert [json.loads(row.json_text) for row in lines] == expected
    assert all(row.json_text.isascii() for row in lines)
