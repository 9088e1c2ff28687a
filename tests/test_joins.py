"""A join to one row keeps the left rows and rejects a repeated key on the right."""

import pytest

from weekmart.operators.joins import join_to_one


def test_join_to_one(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(1, 10), (3, 30)], "k int, w int")
    got = sorted(map(tuple, join_to_one(left, right, ["k"]).collect()), key=repr)
    assert got == [(1, "a", 10), (1, "b", 10), (2, "c", None), (None, "d", None)]
    with pytest.raises(Exception, match='more than one row to join for k = {"k":1}'):
        join_to_one(left, right.union(right), ["k"]).collect()
