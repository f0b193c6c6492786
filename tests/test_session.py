"""Intermediate tables are deleted one by one, and only those."""

import os

from pagegrid.session import delete_table, materialize


def test_only_the_given_written_table_is_deleted(spark, tmp_path):
    one, two = (materialize(spark.range(n), "numbers") for n in (3, 5))
    own = f"{tmp_path}/own.parquet"
    spark.range(7).write.parquet(own)
    gone = one.inputFiles()[0].removeprefix("file:")
    assert os.path.exists(gone)
    delete_table(one)
    delete_table(spark.read.parquet(own))
    assert not os.path.exists(os.path.dirname(gone))
    assert two.count() == 5 and spark.read.parquet(own).count() == 7
