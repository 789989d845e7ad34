"""Test the on-disk size of stored tables."""

from riskpanel.sources.plain import OverwriteTable
from tests.helpers import assert_same_table


def test_hex_ids_compress_below_65_percent_of_raw_size(spark, tmp_path):
    df = spark.range(0, 5_000, 1, 1).selectExpr("sha2(string(id), 256) AS customer_id")
    assert_same_table(OverwriteTable(spark, f"{tmp_path}/table").replace(df), df)
    size_bytes = sum(file.stat().st_size for file in tmp_path.glob("table/*.parquet"))
    assert 0 < size_bytes < 0.65 * 64 * 5_000
