"""Test that `assert_rows`, which the rest of the suite relies on, detects mismatches."""

import pytest

from tests.support import arrow_table, assert_rows

RESULT = arrow_table("id int, share double", [(1, 0.5), (1, 0.5), (2, None)])


def test_assert_rows_ignores_row_order_and_floating_point_error():
    assert_rows(RESULT, [(2, None), (1, 0.5), (1, 0.5 + 1e-15)])


@pytest.mark.parametrize(
    "expected",
    [
        [(1, 0.5), (2, None)],
        [(1, 0.5), (1, 0.5)],
        [(1, 0.5), (1, 0.5), (2, 0.0)],
        [(1, 0.5), (1, None), (2, None)],
        [(1, 0.5), (1, 0.500001), (2, None)],
        [(1, 0.5), (1, 0.5), (2, None), (3, None)],
    ],
)
def test_assert_rows_raises_on_mismatch(expected):
    with pytest.raises(AssertionError):
        assert_rows(RESULT, expected)
