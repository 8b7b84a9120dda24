"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from cobasket.cli import main
from cobasket.plans import catalog, two_pass
from tests.helpers import assert_matches_sql, read_report_text

pytestmark = pytest.mark.usefixtures("spark")


def test_mine_with_row_filter(small_export, tmp_path, capsys):
    main(["mine", small_export, str(tmp_path), "--support=4", "--row-filter=2"])
    assert capsys.readouterr().out == "1 frequent itemsets\n"
    assert read_report_text(tmp_path).endswith(")\nFrequent Itemsets:\n('100')")


def test_mine_with_two_chunks(small_export, tmp_path):
    main(
        [
            "mine",
            small_export,
            str(tmp_path),
            "--support=4",
            "--row-filter=1",
            "--n-chunks=2",
        ]
    )
    assert read_report_text(tmp_path).endswith(
        "'98')\nFrequent Itemsets:\n('100'),('98')"
    )


@pytest.mark.parametrize(
    "options",
    [
        ["--support=0"],
        ["--support=3", "--n-chunks=4"],
        ["--support=4", "--row-filter=2", "--n-chunks=2"],
    ],
)
def test_mine_rejects_invalid_support_options(small_export, tmp_path, options):
    with pytest.raises(SystemExit):
        main(["mine", small_export, str(tmp_path), *options])
    assert not (tmp_path / "report").exists()


def test_report_does_not_overwrite_unrelated_files(small_export, tmp_path, capsys):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "annual.txt").write_text("kept")
    with pytest.raises(SystemExit):
        main(["mine", small_export, str(tmp_path), "--support=3"])
    assert "annual.txt" in capsys.readouterr().err
    assert (tmp_path / "report" / "annual.txt").exists()


def test_ingest_is_idempotent(small_export, tmp_path, capsys):
    for _ in range(2):
        main(["ingest", small_export, f"{tmp_path}/store"])
    assert capsys.readouterr().out == "1 new files\n0 new files\n"


def test_batch_job_writes_result(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    result_path = f"{tmp_path}/result"
    main(["run", "chunk_thresholds", data_dir, "--result", result_path])
    assert_matches_sql(
        spark.read.parquet(result_path), data_dir, two_pass.CHUNK_THRESHOLDS_SQL
    )


def test_streaming_job_processes_available_files_and_prints_table(tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    command = ["follow", "new_visits", f"{tmp_path}/inbox", f"{tmp_path}/job"]
    main(command)
    (tmp_path / "inbox" / "visits.csv").write_text(
        "visitor_id,shop_id\nv1,kiosk\nv1,kiosk\n"
    )
    main(command)
    assert capsys.readouterr().out.count("kiosk") == 1


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["run", "no_such_job", "tables"], "invalid choice"),
        (["run", "itemset_table_publish", "tables"], "--output"),
        (["follow", "watch_set_alerts", "inbox", "state"], "data_dir"),
    ],
)
def test_rejects_unknown_job_or_missing_options(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command)
    assert complaint in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in (catalog.batch_jobs() | catalog.streaming_jobs()).items():
        assert f" {name}\n    {catalog.get_job_description(job)}" in listing
        assert f"`{name}`" in readme
