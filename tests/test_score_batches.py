"""Tests for the scoring stream's micro-batches, which include a row for each statement date."""

from riskpanel.sources.inputs import TEST, read_input
from riskpanel.sources.scratch import materialize
from riskpanel.streaming.scoring import CustomerScores
from tests.helpers import assert_same_table


def test_packing_keeps_batch_narrow_and_preserves_features(spark, odd_data, tmp_path):
    job = CustomerScores(spark, str(tmp_path), ensemble=None)
    statements_df = read_input(spark, odd_data, TEST.statements)
    batch_df = materialize(job.transform(statements_df))
    assert len(batch_df.columns) <= 6
    unpacked_df = job._packing.unpack(batch_df.filter("s_2 IS NULL"))
    assert_same_table(unpacked_df, job.blocks.transform(statements_df))
