"""Merges resume over grown and differently cut input; merged files keep every row; malformed exports fail."""

import pytest

from satlake.operators import analytics
from satlake.sources import exports

UNSPENT = ["tx_hash", "output_index", "output_value", "output_address", "source"]


def bag(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


@pytest.mark.parametrize("read, good", [(exports.read_inputs_csv, "h,0,5,a,2020-01-01T00:00:00"), (exports.read_outputs_csv, None)])
def test_malformed_line_fails_a_count_and_a_narrow_select(spark, tmp_path, read, good):
    (tmp_path / "part.csv").write_text("h,x,y,z,not a time\n")
    for use in (lambda df: df.count(), lambda df: df.select("tx_hash").collect()):
        with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
            use(read(spark, str(tmp_path / "part.csv")))


def test_coinbase_without_a_paid_output_has_no_address(spark):
    ledger = spark.sql("""select 0 tx_index, 7 height, timestamp_ntz'2020-01-01' block_time,
        array(named_struct('value', 0L, 'script', X'6A')) outputs, array(named_struct('script_sig', X'2F61622F')) inputs""")
    row = analytics.coinbase_rewards(ledger).first()
    assert (row.reward, row.payout_address, row.tag) == (0, None, "/ab/")
