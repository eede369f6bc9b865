from pathlib import Path

import pytest

from farpoint import cli
from farpoint.jobs import text_files
from farpoint.jobs.outlier_store import OutlierStore
from farpoint.plans import inputs
from farpoint.sources import text
from farpoint.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import MALFORMED_LINES

GRID_LINES = [f"{x},{y}" for x in range(20) for y in range(20)]


def write_lines(path: Path, lines: list[str]) -> str:
    path.write_text("\r\n".join(lines))
    return str(path)


def read_output_lines(output_dir: str) -> list[str]:
    part_files = Path(output_dir).glob("part-*")
    return sorted(
        line
        for part_file in part_files
        for line in part_file.read_text().split("\n")[:-1]
    )


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args: object) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.strip()

    return run_cli


@pytest.mark.parametrize("detector", text_files.DETECTORS)
def test_detect_reports_outliers_in_original_units(command, tmp_path, detector):
    input_path = write_lines(
        tmp_path / "points.txt", [*GRID_LINES, *MALFORMED_LINES, "-150.5,+.0005"]
    )
    report_path = command(
        "detect", input_path, tmp_path / "report", "--detector", detector, "--k", 1
    )
    assert read_output_lines(report_path) == ["Outlier (x,y): ( -150.5 , 5.0E-4)"]


def test_rerun_overwrites_report(spark, command, tmp_path):
    input_path = write_lines(tmp_path / "points.txt", [*GRID_LINES, "-150,0"])
    report_path = tmp_path / "out"
    for factor, num_outliers in [(5, 1), (5, 1), (50, 0)]:
        command("detect", input_path, report_path, "--k", 1, "--factor", factor)
        assert text.read_report(spark, report_path).count() == num_outliers
        assert spark.read.text(str(report_path)).count() == num_outliers
        assert spark.read.text(f"{report_path}/*").count() == num_outliers


def test_neighbor_options_require_sample_knn_detector(command, tmp_path):
    input_path = write_lines(tmp_path / "points.txt", [*GRID_LINES, "-150,0"])
    options = (
        "--k",
        1,
        "--divisor",
        2,
        "--per-cluster",
        1_000,
        "--first-rank",
        1,
        "--last-rank",
        1,
    )
    report_path = command(
        "detect", input_path, tmp_path / "report", "--detector", "sample-knn", *options
    )
    assert read_output_lines(report_path) == []
    with pytest.raises(SystemExit, match="no setting divisor, per_cluster"):
        command("detect", input_path, tmp_path / "report", *options)


def test_line_keys_distinguish_duplicates_and_are_independent_of_partitioning(
    spark, monkeypatch
):
    lines_df = spark.createDataFrame(
        [(line,) for line in [*GRID_LINES, *["0,0"] * 99]], "line string"
    )
    keyed_rows = sorted(text.with_line_keys(lines_df).collect())
    assert len({key for _, key in keyed_rows}) == len(keyed_rows) == 499
    monkeypatch.setattr(text, "LINES_PER_TASK", 33)
    assert sorted(text.with_line_keys(lines_df.repartition(17)).collect()) == keyed_rows


def test_saved_detector_scores_new_files(command, tmp_path):
    model_path = command(
        "calibrate", write_lines(tmp_path / "old.txt", GRID_LINES), tmp_path / "model"
    )
    input_path = write_lines(
        tmp_path / "new.txt", ["3.5,3.5", "90,9", "90,9", *MALFORMED_LINES]
    )
    report_path = command("score", input_path, model_path, tmp_path / "report")
    assert read_output_lines(report_path) == ["Outlier (x,y): ( 90.0 , 9.0)"] * 2
    with pytest.raises(FileNotFoundError):
        command("score", input_path, tmp_path / "nothing", tmp_path / "report")


def test_ingest_is_idempotent(spark, command, tmp_path):
    input_path = write_lines(
        tmp_path / "points.txt", ["1,2", *MALFORMED_LINES, "1,2", *MALFORMED_LINES]
    )
    for _ in range(2):
        table_path = command(
            "ingest", input_path, tmp_path / "table", tmp_path / "quarantine"
        )
    assert spark.read.parquet(table_path).collect() == [(1, 2), (1, 2)]
    quarantine_df = text.open_line_table(spark, tmp_path / "quarantine").read()
    assert sorted(row.line for row in quarantine_df.collect()) == sorted(
        MALFORMED_LINES * 2
    )


def test_apply_feed_updates_both_tables_and_is_idempotent(spark, skewed_dir, tmp_path):
    store = OutlierStore(spark, tmp_path, inputs.model(spark, skewed_dir, "k50"))
    store.load(read_table(spark, skewed_dir, "points"))
    feed_df = read_table(spark, skewed_dir, "point_feed")
    changes_df = store.apply_feed(feed_df)
    upsert_sql = """SELECT * FROM points ANTI JOIN point_feed USING (point_id)
        UNION SELECT * EXCLUDE (received_at) FROM point_feed"""
    expected_points = run_sql(upsert_sql, skewed_dir)
    outliers = store.outliers.read().toArrow()
    assert_same_rows(store.points.read(), expected_points)
    current_outliers_df = changes_df.filter("status != 'cleared'").selectExpr(
        "point_id", "new_score score"
    )
    assert_same_rows(current_outliers_df, outliers.select(["point_id", "score"]))

    assert {row.status for row in store.apply_feed(feed_df).collect()} == {"kept"}
    assert_same_rows(store.points.read(), expected_points)
    assert_same_rows(store.outliers.read(), outliers)
