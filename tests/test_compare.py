"""The comparison must notice the differences that matter."""

import pytest

from tests.compare import assert_same_rows

LARGE = 2**62 + 1


def test_large_integers_nulls_and_nan_are_told_apart(spark, sf001):
    rows = spark.createDataFrame([(1, LARGE, float("nan")), (2, None, None)], "k long, v long, x double")
    same = f"SELECT * FROM (VALUES (1::BIGINT, {LARGE}::BIGINT, 'nan'::DOUBLE), (2, NULL, NULL)) t(k, v, x)"
    assert assert_same_rows(rows, sf001, same) == 2
    for wrong in (same.replace(str(LARGE), str(LARGE + 1)), same.replace("NULL)", "'nan'::DOUBLE)"),
                  same.replace("'nan'::DOUBLE", "NULL::DOUBLE")):
        with pytest.raises(AssertionError):
            assert_same_rows(rows, sf001, wrong)
