"""Tests that a malformed date raises an error only when the batches for that day are read."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from offerflow.plans.batches import cast_fecha
from offerflow.schema import CSV_HEADER


def test_malformed_date_fails_only_the_affected_batch_date(spark, tmp_path):
    def make_batch_csv(*dates):
        return "\n".join([",".join(CSV_HEADER), *(text + ",x" * 11 for text in dates)])

    # The invalid date and the truncated file are synthetic test data.
    files = [
        ("a/Uno_2024-02-05.csv", make_batch_csv("2024-02-04", "2024-02-04", "")),
        ("a/Dos_2024-02-05.csv", make_batch_csv("yesterday")[:-4]),
        ("a/Uno_2024-02-06.csv", make_batch_csv("2024-02-06", "2024-02-30")),
    ]
    spark.createDataFrame(files, "file_path string, csv_text string").write.parquet(
        f"{tmp_path}/batch_files.parquet"
    )

    actual = cast_fecha(spark, str(tmp_path), date(2024, 2, 5)).collect()
    assert set(map(tuple, actual)) == {
        ("2024-02-04", date(2024, 2, 4), 2),
        (None, None, 1),
    }
    with pytest.raises(SparkRuntimeException, match="malformed fecha: 2024-02-30"):
        cast_fecha(spark, str(tmp_path), date(2024, 2, 6)).collect()
