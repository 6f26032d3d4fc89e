"""End-to-end CLI tests, from input files to word counts."""

import json
import os

import pytest

from tests.support import (
    SUNDAY,
    SUNDAY_UTC,
    make_api_post,
    assert_same_rows,
    create_df,
    read_table,
    collect_tuples,
    write_tables,
)
from threadtally.catalog import QUERIES
from threadtally.cli import build_parser, main
from threadtally.plans.collection.pulls import extract_posts_to_archive


def test_every_query_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in QUERIES:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data" in capsys.readouterr().out


def test_counts_weekly_file_with_builtin_lexicon(spark, tmp_path, warehouse):
    titles = ["Bought the stocks", "Buying a stock", "She buys stocks"]
    input_path = str(tmp_path / "week.parquet")
    posts = [("ann", title, SUNDAY_UTC) for title in titles]
    create_df(
        spark, "author STRING, title STRING, created_utc BIGINT", posts
    ).write.parquet(input_path)

    target_args = [
        "--dataset",
        warehouse.dataset,
        "--subreddit",
        "stocks",
        "--mode",
        "submission",
    ]
    main(["count", "--input", input_path, *target_args], spark)
    expected = [("stocks", word, 3, SUNDAY) for word in ("buy", "stock", "buy_stock")]
    assert_same_rows(
        collect_tuples(spark.table(f"{warehouse.dataset}.submission_wordcounts")),
        expected,
    )


def test_ingesting_landed_json_keeps_latest_record(spark, tmp_path):
    input_dir = tmp_path / "my files"
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for mtime_offset, (suffix, titles) in enumerate(
        [("_z", ["first"]), ("_a", ["second", "third"])]
    ):
        path = input_dir / f"penny_stocks_submission_2022-03-06{suffix}.json"
        path.write_text(
            "".join(json.dumps(make_api_post("a", title=t)) + "\n" for t in titles)
        )
        os.utime(path, (SUNDAY_UTC + mtime_offset, SUNDAY_UTC + mtime_offset))

    for _ in range(2):
        main(["land", "json", str(input_dir), "--data", data_dir], spark)
    assert sorted(row["line_id"] for row in read_table(data_dir, "archive_lines")) == [
        1,
        2,
        3,
    ]

    main(
        [
            "ingest_submissions_to_lake",
            "--data",
            data_dir,
            "--strict",
            "--output",
            output_dir,
        ],
        spark,
    )
    lake_df = spark.read.parquet(output_dir).select("subreddit", "title")
    assert collect_tuples(lake_df) == [("penny_stocks", "third")]


def test_weekly_run_requires_only_a_landed_file(spark, tmp_path, warehouse):
    input_path = tmp_path / "stocks_submission_2022-03-06.json"
    data_dir = str(tmp_path / "data")
    titles = {"a": "Stocks", "b": "The stock", "c": "A stock"}
    input_path.write_text(
        "\n".join(
            json.dumps(make_api_post(post_id, title=t)) for post_id, t in titles.items()
        )
    )
    main(["land", "json", str(input_path), "--data", data_dir], spark)

    interval_args = ["--start", "2022-03-06", "--end", "2022-03-13"]
    main(
        [
            "weekly_run",
            "--data",
            data_dir,
            "--dataset",
            warehouse.dataset,
            *interval_args,
        ],
        spark,
    )
    counts_df = spark.table(f"{warehouse.dataset}.submission_wordcounts")
    assert collect_tuples(counts_df) == [("stocks", "stock", 3, SUNDAY)]


def test_archive_round_trips_through_land_command(
    spark, awkward_dir, tmp_path, warehouse
):
    posts_df = extract_posts_to_archive(spark, awkward_dir, warehouse)
    data_dir = write_tables(tmp_path / "data")
    main(["land", "json", f"{warehouse.folder.uri}/archive", "--data", data_dir], spark)
    landed_df = spark.read.parquet(f"{data_dir}/archive_lines.parquet")
    assert_same_rows(
        collect_tuples(
            landed_df.select("subreddit", "post_mode", "file_week", "json_text")
        ),
        collect_tuples(
            posts_df.select("subreddit", "post_mode", "week_start", "json_text")
        ),
    )


def test_converts_and_exports_landed_csv(spark, tmp_path):
    input_path = tmp_path / "stocks_comment_2022-03-06.csv"
    data_dir = str(tmp_path / "data")
    input_path.write_bytes(
        b'id,author,created_utc,body,total_awards_received\r\n12e3,,1,"a\r\nb",\r\n'
    )
    main(["land", "csv", str(input_path), "--data", data_dir], spark)

    output_dir = tmp_path / "out"
    export_args = [
        "--output",
        str(output_dir),
        "--format",
        "json",
        "--option",
        "ignoreNullFields=false",
    ]
    main(["convert_csv_to_parquet", "--data", data_dir, *export_args], spark)
    record = json.loads("".join(path.read_text() for path in output_dir.glob("part-*")))
    assert (record["id"], record["post_text"], record["num_comments"]) == (
        "12e3",
        "a\r\nb",
        None,
    )
