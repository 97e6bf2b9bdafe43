"""Reports on landed files. All damage here is made up for the tests."""

import random

from advertmart.cli import main
from advertmart.schema import POSTING_FIELDS, URL
from advertmart.sources.warehouse import Warehouse
from tests.support.tables import assert_rows, write_files

HEADER = ",".join(POSTING_FIELDS)


def test_corrupt_files_are_reported_and_excluded_from_load(
    spark, awkward_dir, tmp_path
):
    contents = {
        "cut.csv": 'job_url,location\ncut,"New',
        "semicolons.csv": "job_url;location\nsemicolons;York",
        "ragged.csv": "job_url,location\nragged",
        "sound.csv": f"{HEADER}\n,,,,sound,,,",
    }
    input_args = [
        "--data",
        awkward_dir,
        "--landing",
        write_files(tmp_path / "landing", contents),
    ]
    (tmp_path / "landing/latin.csv").write_bytes("job_url\nplain\n£".encode("latin-1"))
    report_path = str(tmp_path / "report")
    warehouse_path = str(tmp_path / "warehouse")

    assert main(["audit", *input_args, "--target", report_path]) == 0
    assert_rows(
        spark.read.parquet(report_path).select("file_path", "verdict", "first_odd_row"),
        [
            ("cut.csv", "cut_off", 1),
            ("latin.csv", "not_utf8", 2),
            ("semicolons.csv", "no_known_column", None),
            ("ragged.csv", "ragged", 1),
        ],
    )
    assert (
        main(["load", *input_args, "--warehouse", warehouse_path, "--hold-damaged"])
        == 0
    )
    loaded_df = Warehouse(spark, warehouse_path).scan(URL.table).select(URL.field)
    assert_rows(loaded_df, [("ragged",), ("sound",)])
