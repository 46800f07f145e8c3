"""Opening stored tables that may not exist yet."""

from __future__ import annotations

import os
import tempfile

from callweave.sources.tables import read_if_present


def test_missing_table_is_none(spark):
    scratch = tempfile.mkdtemp(prefix="tables-")
    assert read_if_present(spark, os.path.join(scratch, "never_written")) is None


def test_written_table_is_read_with_given_schema(spark):
    scratch = tempfile.mkdtemp(prefix="tables-")
    path = os.path.join(scratch, "ids")
    spark.range(5).write.parquet(path)
    assert read_if_present(spark, path).count() == 5
    assert read_if_present(spark, path, spark.range(1).schema).columns == ["id"]
