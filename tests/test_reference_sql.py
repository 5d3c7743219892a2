"""Queries over the exported tables against their reference SQL, run in DuckDB."""

import duckdb
import pytest

from satlake.plans import queries as q


def test_transaction_sides_lists(spark, data_root):
    folder = f"{data_root}/odd"
    con = duckdb.connect()
    ins = con.sql(f"SELECT * FROM read_parquet('{folder}/prior_inputs.parquet')").fetchall()
    outs = con.sql(f"SELECT * FROM read_parquet('{folder}/prior_outputs.parquet')").fetchall()

    def key(t):
        return tuple((x is not None, x) for x in t)

    payers, payees = {}, {}
    for tx, idx, val, addr, _ in ins:
        payers.setdefault(tx, []).append((idx, val, addr))
    for tx, idx, val, addr in outs:
        payees.setdefault(tx, []).append((idx, val, addr))
    expected = {tx: (sorted(payers[tx], key=key), sorted(payees[tx], key=key)) for tx in payers if tx in payees}
    got = {r.tx_hash: ([tuple(p) for p in r.payers], [tuple(p) for p in r.payees])
           for r in q.transaction_sides(spark, folder).collect()}
    assert got == expected
