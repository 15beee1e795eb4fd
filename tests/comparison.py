"""Order-insensitive comparison of results, with a floating-point tolerance."""

import math


def collect_rows(table):
    """Collect a DataFrame's rows as tuples, using Arrow to keep timestamps timezone-aware."""
    return [tuple(row.values()) for row in table.toArrow().to_pylist()]


def format_schema(table):
    return ", ".join(f"{name} {dtype}" for name, dtype in table.dtypes)


def _row_sort_key(row):
    return [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order.

    Floats are ignored when sorting, so the non-float values must distinguish the rows.
    """
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
