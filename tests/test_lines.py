import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farpoint.functions.columns import get_json_number
from farpoint.functions.lines import format_number, classify_line
from farpoint.sources import text
from tests.made_up import BAD_JSON, MALFORMED_LINES


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_parse_points_requires_exactly_two_plain_decimals(spark):
    lines_df = make_lines_df(
        spark, ["1,2", "1,2", "-1.5,+.5", "007,0", None, *MALFORMED_LINES]
    )
    assert sorted(text.parse_points(lines_df).collect()) == [
        (-1.5, 0.5),
        (1, 2),
        (1, 2),
        (7, 0),
    ]
    assert [row.line for row in text.filter_invalid_lines(lines_df).collect()] == [
        None,
        *MALFORMED_LINES,
    ]


def test_classify_line_returns_first_matching_status(spark):
    # Synthetic test data; the invalid lines are malformed on purpose.
    expected_statuses = {
        "1,2": "valid",
        "": "empty",
        " ": "field_count",
        ",,": "field_count",
        ",": "missing",
        "x,": "missing",
        "1, ": "bad_number",
        "9" * 309 + ",1": "bad_number",
    }
    result_df = make_lines_df(spark, expected_statuses).select(
        "line", classify_line(F.col("line"))
    )
    assert dict(result_df.collect()) == expected_statuses


def test_lines_write_read_round_trip(spark, tmp_path):
    lines = ["\N{BYTE ORDER MARK}1,2", *MALFORMED_LINES]
    path = str(tmp_path / "lines")
    text.as_text_rows(make_lines_df(spark, lines)).write.text(path)
    assert sorted(row.line for row in text.scan_lines(spark, path).collect()) == sorted(
        lines
    )


@pytest.mark.parametrize(
    ("value", "written"),
    [
        (0.0, "0.0"),
        (-0.0, "-0.0"),
        (-2.0, "-2.0"),
        (0.001, "0.001"),
        (0.00015, "1.5E-4"),
        (9_999_999.5, "9999999.5"),
        (1e7, "1.0E7"),
        (-2e23, "-2.0E23"),
    ],
)
def test_number_format(value, written):
    assert format_number(value) == written


@settings(derandomize=True, database=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_formatted_numbers_round_trip(value):
    assert float(format_number(value)) == value


def test_get_json_number_extracts_only_top_level_numbers_from_valid_json(spark):
    documents = [
        ' {"k": -1.5e2} ',
        '{"a": [1], "k": 3}',
        *BAD_JSON,
        '[{"k": 1}]',
        '{"k": 1}]',
    ]
    documents += [
        '{"k":7},{}]',
        '{"k":1},{}] junk',
        '{"k":1},{"_end":"0"}]',
        '{"k":1},{"k":2}',
    ]
    result_df = make_lines_df(spark, documents).select(get_json_number("line", "k"))
    assert [value for (value,) in result_df.collect()] == [-150, 3] + [None] * (
        len(documents) - 2
    )
