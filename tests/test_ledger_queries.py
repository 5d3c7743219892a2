"""Named ledger queries against brute-force computations on the small and the dirty tables."""

import math
from collections import Counter

import numpy as np
import pytest
from ledger_model import Model, b58check, hash160, scan_label, script_type

from satlake.operators import blocks, tables
from satlake.plans import queries as q


class Bag:
    """A multiset of rows whose float fields compare within a relative 1e-9."""

    def __init__(self, rows):
        self.rows = [tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r) for r in rows]

    @staticmethod
    def _key(r):
        return tuple(None if isinstance(x, float) else x for x in r)

    def __eq__(self, other):
        if len(self.rows) != len(other.rows):
            return False
        if Counter(map(self._key, self.rows)) != Counter(map(self._key, other.rows)):
            return False

        def order(r):
            return tuple((x is None, x if isinstance(x, float) else 0.0) for x in r)

        groups_a, groups_b = {}, {}
        for r in self.rows:
            groups_a.setdefault(self._key(r), []).append(r)
        for r in other.rows:
            groups_b.setdefault(self._key(r), []).append(r)
        for k, a in groups_a.items():
            for ra, rb in zip(sorted(a, key=order), sorted(groups_b[k], key=order)):
                for x, y in zip(ra, rb):
                    if isinstance(x, float) or isinstance(y, float):
                        if x is None or y is None or not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                            return False
        return True

    def __repr__(self):
        return f"Bag({len(self.rows)} rows: {sorted(self.rows, key=repr)[:5]} ...)"


def bag(rows):
    return Bag(rows)


def spark_bag(df, cols):
    return bag([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def model(spark, folder):
    rows = tables.transactions(blocks.decoded_block_file(spark, q.block_file(folder), detail=True)).collect()
    return Model(rows, folder)


def test_outputs_table_labels(spark, folder, model):
    got = spark_bag(q.outputs_table(spark, folder), ["tx_hash", "output_index", "output_value", "output_address"])
    exp = bag((t.tx_hash, i, o.value, scan_label(bytes(o.script)))
              for t in model.all_txs for i, o in enumerate(t.outputs))
    assert got == exp


def test_output_scripts(spark, folder, model):
    got = spark_bag(q.output_scripts(spark, folder), ["tx_hash", "output_index", "value", "script_length", "script"])
    assert got == bag((t.tx_hash, i, o.value, len(o.script), bytes(o.script)) for t in model.all_txs for i, o in enumerate(t.outputs))


def test_script_templates(spark, folder, model):
    got = spark_bag(q.script_addresses_template(spark, folder), ["tx_hash", "output_index", "script_type", "address"])

    def addr(s):
        t = script_type(s)
        if t == "p2pkh":
            return b58check(0, s[3:23])
        if t == "p2sh":
            return b58check(5, s[2:22])
        if t == "p2pk":
            return b58check(0, hash160(s[1:-1]))
        return None

    exp = bag((t.tx_hash, i, script_type(bytes(o.script)), addr(bytes(o.script)))
              for t in model.all_txs for i, o in enumerate(t.outputs))
    assert got == exp


def test_transaction_summary(spark, folder, model):
    got = spark_bag(q.transaction_summary(spark, folder), ["tx_hash", "tx_value", "time", "num_inputs", "num_outputs"])
    exp = bag((t.tx_hash, sum(o.value for o in t.outputs), t.block_time, len(t.inputs), len(t.outputs))
              for t in model.all_txs)
    assert got == exp


def test_pubkeys_to_addresses(spark, folder, model):
    got = spark_bag(q.pubkeys_to_addresses(spark, folder), ["key_id", "hash160", "address"])
    exp = []
    for k in model.watch_keys:
        key = k["public_key"]
        if key is None:
            exp.append((k["key_id"], None, None))
        else:
            h = hash160(key)
            exp.append((k["key_id"], h.hex(), b58check(0, h)))
    assert got == bag(exp)
