"""Tests for listing, reading and writing files in the landing store."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import product
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from advertmart.schema import POSTING_FIELDS, TEXT_FIELDS
from advertmart.sources.files import to_source_path, read_contents, scan_files
from advertmart.sources.landing import (
    FOLDER_COLUMNS,
    LandingStore,
    parse_folder_columns,
)
from advertmart.sources.listing import list_files
from advertmart.sources.tables import read_table
from tests.support.awkward import BOARDS
from tests.support.load_model import (
    parse_file_records,
    read_landing_texts,
    records_in_load_order,
)
from tests.support.plans import count_shuffled_rows
from tests.support.tables import (
    assert_rows,
    frame,
    postings,
    read_rows,
    settings,
    write_files,
)


def force_small_splits(spark, split_bytes, block_lines):
    """Configure split and Arrow batch sizes so Spark splits small files as it would large ones."""
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
            "spark.sql.execution.arrow.maxRecordsPerBatch": block_lines,
        },
    )


def test_records_match_csv_module(spark, data_dir, tmp_path):
    store = LandingStore(
        spark, write_files(tmp_path / "odd [name] 100%", read_landing_texts(data_dir))
    )
    assert_rows(store.read(store.files()), records_in_load_order(data_dir))


def test_reads_files_split_across_tasks(spark, awkward_dir, tmp_path):
    root = write_files(tmp_path / "odd [name] 100%", read_landing_texts(awkward_dir))
    store = LandingStore(spark, root)
    with force_small_splits(spark, split_bytes=20_000, block_lines=7):
        records_df = store.read(store.files())
    assert_rows(records_df, records_in_load_order(awkward_dir))


@pytest.mark.parametrize(
    "split_bytes, block_lines", [(18, 100), (1 << 20, 1), (1 << 20, 5)]
)
def test_reads_records_spanning_block_boundaries(
    spark, tmp_path, split_bytes, block_lines
):
    records = 'u1,"é,\n""two""\r\n\nlines, and more than a piece"\r\n\r\n\ufeffu2,\n\n\nu3,"a\n"'
    contents = {
        f"{padding}.csv": f'{prefix}"job_url",job_description,{"x" * padding}\r\n{records}{suffix}'
        for padding, (prefix, suffix) in enumerate(
            product(["", "\ufeff", "\ufeff\r\n"], ["", "\n", "\r\n"])
        )
    }
    store = LandingStore(spark, write_files(tmp_path, contents))
    with force_small_splits(spark, split_bytes, block_lines):
        records = store.read(store.files())
    assert_rows(
        records,
        [record for file in contents.items() for record in parse_file_records(*file)],
    )


def test_record_counts_match_csv_module_for_random_quotes_and_newlines(spark, tmp_path):
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", " ", "é"]
    # The last line closes any open quoted field without opening a new one.
    contents = {
        f"{n}.csv": f'job_title,location\n{"".join(rng.choices(tokens, k=n))}\nend"'
        for n in range(150)
    }
    store = LandingStore(spark, write_files(tmp_path, contents))
    with force_small_splits(spark, split_bytes=1 << 20, block_lines=11):
        records_df = store.read(store.files())
    counts = Counter(
        r["file_path"] for file in contents.items() for r in parse_file_records(*file)
    )
    assert_rows(
        records_df.groupBy("file_path").agg(F.max("row_in_file")), counts.items()
    )


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    csv_body = "".join(f'{n},"first\n\nline ""{n}""\r\n"\r\n' for n in range(1, 60_001))
    store = LandingStore(
        spark, write_files(tmp_path, {"a.csv": f"job_url,location\n{csv_body}"})
    )
    assert scan_files(store.files(), "text").select("split").distinct().count() > 2
    records_df = store.read(store.files()).select("row_in_file", "job_url", "location")
    assert_rows(
        records_df, [(n, str(n), f'first\n\nline "{n}"\r\n') for n in range(1, 60_001)]
    )


def test_supports_filesystem_accessible_only_via_spark_session(
    spark, awkward_dir, tmp_path, mount
):
    hidden_files = {
        name: "job_url\nu"
        for name in ("x/2024/1/2/_a.csv", "x/2024/1/3/.b.csv", "_y/c.csv")
    }
    contents = (
        read_landing_texts(awkward_dir) | hidden_files | {"x/2024/1/4/empty.csv": ""}
    )
    local_store = LandingStore(spark, write_files(tmp_path / "landing", contents))
    mounted_store = LandingStore(spark, f"{mount}/landing")
    assert_rows(mounted_store.folders(), local_store.folders().collect())
    assert_rows(
        mounted_store.all_files().select(mounted_store.file_path()), zip(contents)
    )
    expected = [
        record for file in contents.items() for record in parse_file_records(*file)
    ]
    assert_rows(mounted_store.read(mounted_store.files()), expected)
    assert_rows(
        mounted_store.read(mounted_store.last_files()),
        local_store.read(local_store.last_files()).collect(),
    )

    output_store = LandingStore(spark, f"{mount}/written")
    output_store.write(
        postings(spark, {"job_url": "u"}), frame(spark, "job_boards", BOARDS)
    )
    assert_rows(output_store.read(output_store.files()).select("job_url"), [("u",)])


def test_scans_only_selected_files(spark, tmp_path, mount):
    write_files(
        tmp_path, {f"a/{name}": "job_url\nu" for name in ("9.csv", "10.csv", "z.txt")}
    )
    scan_df = scan_files(LandingStore(spark, mount).last_files(), "text")
    assert scan_df.inputFiles() == [f"{mount}/a/9.csv"]


def test_reads_store_exceeding_listing_and_scan_batch_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("advertmart.sources.listing.FOLDERS_AT_ONCE", 2)
    monkeypatch.setattr("advertmart.sources.listing.FILES_PER_PART", 4)
    monkeypatch.setattr("advertmart.sources.files.FILES_PER_TURN", 5)
    monkeypatch.setattr("advertmart.sources.files.MAX_FILES_PER_SCAN", 5)
    headers = ["job_url,location", "location,job_url", '"two\nlines",job_url']
    contents = {
        f"a/2024/{n % 4}/{n}/x.csv": f'{headers[n % 3]}\n{n},"b\nc"\nd,e'
        for n in range(13)
    }
    store = LandingStore(spark, write_files(tmp_path, contents))
    files_df = store.files()
    assert len(files_df.inputFiles()) == 4
    with force_small_splits(spark, split_bytes=1 << 20, block_lines=1):
        records_df = store.read(files_df)
    assert_rows(
        records_df,
        [record for file in contents.items() for record in parse_file_records(*file)],
    )


def test_records_are_shuffled_once_with_broadcast_disabled(spark, tmp_path):
    csv_body = "".join(f'{n},"a\nb"\n' for n in range(500))
    contents = {f"{n}.csv": f"job_url,location\n{csv_body}" for n in range(4)}
    store = LandingStore(spark, write_files(tmp_path, contents))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        records_df = store.read(store.files())
        assert len(records_df.collect()) == 2000
    assert 2000 <= count_shuffled_rows(records_df) < 2100


def test_empty_store_returns_no_records(spark, tmp_path):
    store = LandingStore(spark, str(tmp_path))
    for df in (
        store.read(store.files()),
        store.read(store.last_files()),
        store.inventory(),
    ):
        assert_rows(df, [])


def test_load_order_is_by_board_then_path_then_row(spark, awkward_dir, tmp_path):
    store = LandingStore(spark, write_files(tmp_path, read_landing_texts(awkward_dir)))
    records_df = store.read_in_load_order(
        store.files(), frame(spark, "job_boards", BOARDS)
    )
    ordered_rows = (
        records_df.orderBy("ingest_seq").select("file_path", "row_in_file").collect()
    )
    assert ordered_rows == [
        (r["file_path"], r["row_in_file"]) for r in records_in_load_order(awkward_dir)
    ]


def test_last_files_selects_last_csv_per_folder(spark, awkward_dir, tmp_path):
    contents = read_landing_texts(awkward_dir)
    last_by_folder = {
        path.rpartition("/")[0]: path
        for path in sorted(contents)
        if path.endswith(".csv")
    }
    expected = [
        record
        for path in last_by_folder.values()
        for record in parse_file_records(path, contents[path])
    ]
    store = LandingStore(spark, write_files(tmp_path, contents))
    assert_rows(store.read(store.last_files()), expected)


@pytest.mark.parametrize("block_lines", [1, 100])
def test_quotes_in_unquoted_fields_are_literal(spark, tmp_path, block_lines):
    titles = ['24" monitor tester', "plain", "two\nlines", '5" disk tester', "last"]
    records = '24" monitor tester,u\nplain,u\n"two\nlines",u\n5" disk tester,u\nlast'
    csv_text = f"job_title,job_url\n{records}"
    store = LandingStore(spark, write_files(tmp_path, {"a.csv": csv_text}))
    with force_small_splits(spark, 1 << 20, block_lines):
        records = store.read(store.files())
    assert_rows(records.select("row_in_file", "job_title"), enumerate(titles, 1))


def test_reads_special_file_names_and_skips_staging_files(spark, tmp_path):
    last_paths = [
        "a/2024/1/2/_retry.csv",
        "a/2024/1/3/.late.csv",
        "_b/2024/1/4/jobs_10:30.csv",
    ]
    paths = [*last_paths, "a/2024/1/2/Jobs.csv"]
    staging_path = f".spark-staging-{UUID(int=1)}/site=a/part-0.csv"
    contents = {
        path: f"job_url\n{path}"
        for path in (*paths, staging_path, "a/2024/1/2/_SUCCESS")
    }
    store = LandingStore(spark, write_files(tmp_path, contents))
    for files_df, expected in (
        (store.files(), paths),
        (store.last_files(), last_paths),
    ):
        assert_rows(
            store.read(files_df).select("file_path", "job_url"), zip(expected, expected)
        )


@pytest.mark.parametrize("is_mounted", [False, True])
def test_hidden_files_are_read_in_place(spark, tmp_path, mount, is_mounted):
    paths = ["_a.csv", "x=1/.b 100%+é$1?#[*].csv", "c.csv._COPYING_", "_d/plain"]
    write_files(tmp_path, dict.fromkeys(paths, "old"))
    store = LandingStore(spark, mount if is_mounted else str(tmp_path))
    lines_df = scan_files(store.all_files(), "text").select(
        to_source_path(F.col("file")), "value"
    )
    contents_df = read_contents(store.all_files()).selectExpr("path", "string(content)")
    write_files(tmp_path, dict.fromkeys(paths, "new"))
    assert_rows(
        contents_df.union(lines_df),
        [(f"{store.root}/{path}", "new") for path in paths] * 2,
    )


def test_folder_summaries(spark, tmp_path):
    contents = {
        "a/2024/03/5/jobs_9.csv": "£",
        "a/2024/03/5/jobs_10.csv": "",
        "a/2024/03/5/notes.CSV": "x",
        "a/2023/2/29/placeholder.txt": "",
        "b/2024/1/2/extra/more.csv": "abc",
        "b/loose.csv": "ab",
        "site=c%2Fd/year=2024/month=1/day=2/part.csv": "a",
        "site=c%2Fd/year=2024/month=1/day=2/.part.csv.swp": "a",
        "_temporary/0/part.csv": "a",
        "d/_SUCCESS": "",
    }
    partition_dir = "site=c%2Fd/year=2024/month=1/day=2"
    assert_rows(
        LandingStore(spark, write_files(tmp_path / "a b%", contents)).folders(),
        [
            ("a/2024/03/5", "a", date(2024, 3, 5), 2, 1, 2, "a/2024/03/5/jobs_9.csv"),
            ("a/2023/2/29", "a", None, 0, 1, 0, None),
            (
                "b/2024/1/2/extra",
                "b",
                date(2024, 1, 2),
                1,
                0,
                3,
                "b/2024/1/2/extra/more.csv",
            ),
            ("b", "b", None, 1, 0, 2, "b/loose.csv"),
            (
                partition_dir,
                "c/d",
                date(2024, 1, 2),
                1,
                1,
                1,
                f"{partition_dir}/part.csv",
            ),
            ("_temporary/0", "_temporary", None, 1, 0, 1, "_temporary/0/part.csv"),
            ("d", "d", None, 0, 1, 0, None),
        ],
    )


def test_postings_round_trip(spark, awkward_dir, tmp_path):
    store = LandingStore(spark, str(tmp_path))
    store.write(
        read_table(spark, awkward_dir, "job_postings"),
        frame(spark, "job_boards", BOARDS),
    )
    sites = {"one": "one", "two": "example/a b+c%"}
    expected = [
        (
            sites.get(row["website_name"], "unknown"),
            *row["load_date"].timetuple()[:3],
            *(row[name] or None for name in POSTING_FIELDS),
        )
        for row in read_rows(awkward_dir, "job_postings")
    ]
    records_df = store.read(store.files(), markers=[""]).withColumns(
        parse_folder_columns(F.col("file_path"))
    )
    assert_rows(records_df.select(*FOLDER_COLUMNS, *POSTING_FIELDS), expected)


def test_write_overwrites_only_matching_day_partition(spark, tmp_path):
    def make_posting(day, url):
        return {"load_date": date(2024, 3, day), "job_url": url, "website_name": "one"}

    store = LandingStore(spark, str(tmp_path))
    boards_df = frame(spark, "job_boards", BOARDS)
    store.write(
        postings(spark, make_posting(4, "kept"), make_posting(5, "old")), boards_df
    )
    store.write(
        postings(spark, make_posting(5, "new"), make_posting(5, "new")), boards_df
    )
    assert_rows(
        store.read(store.files()).select("job_url"), [("kept",), ("new",), ("new",)]
    )


def test_failed_write_raises(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    store = LandingStore(spark, str(tmp_path / "file" / "landing"))
    postings_df = postings(spark, {"date_extracted": datetime(2024, 1, 1)})
    with pytest.raises(Exception, match="(?i)director|mkdirs"):
        store.write(postings_df, frame(spark, "job_boards", BOARDS))


def test_special_characters_round_trip(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\x85",
        "\ufeff",
        "🚀",
    ]
    rows = [
        {
            name: "".join(rng.choices(tokens, k=rng.randint(1, 5)))
            for name in TEXT_FIELDS
        }
        for _ in range(500)
    ]
    store = LandingStore(spark, str(tmp_path))
    store.write(postings(spark, *rows), frame(spark, "job_boards", BOARDS))
    records_df = store.read(store.files()).select("row_in_file", *TEXT_FIELDS)
    assert_rows(
        records_df,
        [{"row_in_file": row_number, **row} for row_number, row in enumerate(rows, 1)],
    )


def test_reads_only_requested_days(spark, tmp_path):
    included_paths = ["a/2024/03/05/x.csv", "site=b/year=2024/month=3/day=5/x.csv"]
    excluded_paths = ["a/2024/3/6/x.csv", "a/2023/3/5/x.csv"]
    root = write_files(
        tmp_path / "2024/3/6",
        dict.fromkeys(included_paths + excluded_paths, "job_url\nu"),
    )
    store = LandingStore(spark, root)
    files_df = store.files(days=[date(2024, 3, 5)])
    assert_rows(
        store.read(files_df).select("file_path"), [(path,) for path in included_paths]
    )


def test_listing_prunes_excluded_folders(spark, tmp_path):
    def should_include(folder):
        assert not folder.startswith("a/2023/")
        return folder != "a/2023"

    root = write_files(
        tmp_path, {"a/2023/1/2/x.csv": "", "a/2024/1/2/deep/y.csv": "y", "z": ""}
    )
    files_df = list_files(spark, root, should_include).select("file_path", "length")
    assert_rows(files_df, [("a/2024/1/2/deep/y.csv", 1), ("z", 0)])
