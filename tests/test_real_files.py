"""Importing CSV dumps and lemma lists by path. All records, valid or malformed, are synthetic."""

from tests.support import (
    SUNDAY_UTC,
    WEEK,
    assert_same_rows,
    day,
    submission,
    collect_tuples,
    write_tables,
)
from threadtally.cli import main
from threadtally.plans.ingest.dumps import import_csv_files
from threadtally.plans.wordcounts.daily import wordcount_by_date
from threadtally.sources.inputs import Inputs
from threadtally.sources.lemma_lists import land_lemma_list

HEADER = "id,author,created_utc,body,total_awards_received\r\n"


def test_import_partitions_by_week_and_quarantines_bad_records(
    spark, tmp_path, warehouse
):
    dump_dir = tmp_path / "dumps"
    long_body = "é" * 3_000_000
    dump_dir.mkdir()
    records = [
        *[f'12e3,,{SUNDAY_UTC}," a,""b""\r\nc\\",'] * 2,
        f"b, ann ,{SUNDAY_UTC + WEEK},{long_body},7",
        "c,ann,n/a,text,0",
        f"d,ann,{SUNDAY_UTC},text,0,surplus",
        f"e,ann,{SUNDAY_UTC}",
    ]
    (dump_dir / "all.csv").write_bytes((HEADER + "\r\n".join(records)).encode())
    (dump_dir / "more.CSV").write_bytes((HEADER + records[0]).encode())
    for _ in range(2):
        lake = import_csv_files(str(dump_dir), warehouse, "comment", "stocks")

    expected = [("12e3", "", SUNDAY_UTC, ' a,"b"\r\nc\\', None, day(0), "stocks")] * 2
    expected += [("b", " ann ", SUNDAY_UTC + WEEK, long_body, 7, day(7), "stocks")]
    assert_same_rows(collect_tuples(lake), expected)
    quarantine = spark.table(f"{warehouse.dataset}.dump_quarantine")
    assert_same_rows(
        collect_tuples(quarantine.selectExpr("file", "reason", "left(record, 6)")),
        [
            ("all.csv", "bad_time", "c,ann,"),
            ("all.csv", "field_count", "d,ann,"),
            ("all.csv", "field_count", "e,ann,"),
            ("more.CSV", "wrong_suffix", None),
        ],
    )


def test_import_infers_subreddit_from_filename(spark, tmp_path, warehouse):
    file = tmp_path / "bonds_comment_2022-03-06.csv"
    file.write_text(f"{HEADER}a,ann,{SUNDAY_UTC},text,1\n")
    main(
        ["import", str(file), "--mode", "comment", "--dataset", warehouse.dataset],
        spark,
    )
    lake = spark.table(f"{warehouse.dataset}.comment_dumps")
    assert collect_tuples(lake) == [
        ("a", "ann", SUNDAY_UTC, "text", 1, day(0), "bonds")
    ]


def test_landing_lemma_list_creates_or_replaces_dictionary(spark, tmp_path):
    titles = [submission(str(n), title=f"geese {n}") for n in range(3)]
    inputs = Inputs(spark, write_tables(tmp_path / "data", lake_submissions=titles))
    invalid_lines = ["no arrow", "two words -> x", "-> x", "bare ->", "a -> b -> c"]
    entries = ["lie -> lay lies", " lay\t->\tlay  Laid ", "lie -> lay", "", " \t"]
    file = tmp_path / "lemmas.txt"
    file.write_bytes("\r\n".join(entries + invalid_lines).encode())
    dictionary = land_lemma_list(inputs, str(file))
    assert sorted(collect_tuples(dictionary)) == [
        ("Laid", "lay", 1),
        ("lay", "lay", 2),
        ("lies", "lie", 1),
    ]
    rejected = spark.read.parquet(f"{inputs.landed_lemmas().newest().uri}/rejected")
    assert_same_rows(collect_tuples(rejected), [(text,) for text in invalid_lines])

    file.write_text("goose -> geese")
    main(["land", "lemmas", str(file), "--data", inputs.data_dir], spark)
    assert collect_tuples(inputs.lemma_forms()) == [("geese", "goose", 1)]
    assert collect_tuples(wordcount_by_date(spark, inputs.data_dir)) == [
        ("stocks", "goose", 3, day(0))
    ]
