"""Tests for parsing vectors and labeled points from text."""

from millrace.operators import points
from tests.builders import make_lines_df
from tests.compare import to_tuples


def parse_valid_points(parser, spark, lines, num_features):
    lines = list(lines)
    return {
        lines[seq]: values
        for seq, *values in to_tuples(parser(make_lines_df(spark, lines), num_features))
    }


def test_parses_dense_and_sparse_vectors(spark):
    expected_by_line = {
        "[1.5,-2]": [[1.5, -2]],
        " [ +2.5E+04 , 1e-999 ] ": [[25000, 0]],
        "(2,[0],[5.5])": [[5.5, 0]],
        " ( 2 , [ 0 , 1 ] , [ 1 , 2 ] ) ": [[1, 2]],
        "(2,[],[])": [[0, 0]],
    }
    invalid_lines = [
        None,
        "",
        "[]",
        "[1]",
        "[1,2,3]",
        "[1,,2]",
        "[1 2]",
        "[1,2",
        "[1,x]",
        "[NaN,1]",
        "[1e999,1]",
        "[1d,2]",
        "[1,2]\n",
    ]
    invalid_lines += [
        "(3,[0],[1])",
        "(2,[2],[1])",
        "(2,[1,0],[1,2])",
        "(2,[0,0],[1,2])",
        "(2,[0,1],[1])",
        "(2,[],[0,1])",
    ]
    invalid_lines += [
        "(2,[0,1],[])",
        "(2,[-1],[1])",
        "(2,[0.0],[1])",
        "(2,[99999999999999999999],[1])",
        "(2,[0],[1e999])",
    ]
    assert (
        parse_valid_points(
            points.feature_points, spark, [*expected_by_line, *invalid_lines], 2
        )
        == expected_by_line
    )


def test_parses_both_labeled_point_formats(spark):
    expected_by_line = dict.fromkeys(
        ["(-1.5,[3,0])", "-1.5,3 0", " -1.5 , 3   0 ", "( -1.5 , (2,[0],[3]) )"],
        [-1.5, [3, 0]],
    )
    invalid_lines = [
        None,
        "[3,0]",
        "1,3",
        "1,3,0",
        "1,3 0 0",
        ",3 0",
        "(?,[3,0])",
        "(1e999,[3,0])",
        "(1,[3,0]",
        "1,[3,0]",
        "(1,3 0)",
    ]
    assert (
        parse_valid_points(
            points.labeled_points, spark, [*expected_by_line, *invalid_lines], 2
        )
        == expected_by_line
    )


def test_parses_high_dimensional_vector_without_truncation(spark):
    values = [float(index) for index in range(20_000)]
    assert parse_valid_points(
        points.feature_points, spark, [str(values)], len(values)
    ) == {str(values): [values]}


def test_class_labels_are_truncated_toward_zero_and_clamped(spark):
    labeled_df = points.labeled_points(
        make_lines_df(spark, ["2.9,0", "-2.9,0", "1e30,0", "-1e30,0"]), 1
    )
    assert [row.label for row in points.with_class_label(labeled_df).collect()] == [
        2,
        -2,
        2**31 - 1,
        -(2**31),
    ]
