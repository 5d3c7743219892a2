"""The command line runs a named query and the decode job."""

import os

from satlake.__main__ import main


def test_decode_job_writes_four_tables(small_dir, tmp_path):
    dst = str(tmp_path / "ledger")
    assert main(["decode", os.path.join(small_dir, "block_lines.parquet"), dst, "--format", "csv"]) == 0
    assert sorted(os.listdir(dst)) == ["input_refs", "inputs", "outputs", "quarantine", "transactions"]
