"""Decoding the raw block file: known answers, variants, malformed lines and round trips."""

import random

import pytest
from blockgen import Tx, TxIn, TxOut, block, coinbase, line, p2pkh, write_lines
from pyspark.sql import functions as F

from satlake.operators import blocks, tables

# Public chain data: the first block, height 0.
GENESIS_HEX = (
    "01000000"
    "0000000000000000000000000000000000000000000000000000000000000000"
    "3ba3edfd7a7b12b27ac72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a"
    "29ab5f49ffff001d1dac2b7c"
    "01"
    "0100000001"
    "0000000000000000000000000000000000000000000000000000000000000000ffffffff"
    "4d04ffff001d0104455468652054696d65732030332f4a616e2f32303039204368616e63656c6c6f72"
    "206f6e206272696e6b206f66207365636f6e64206261696c6f757420666f722062616e6b73ffffffff"
    "0100f2052a01000000"
    "434104678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb6"
    "49f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5fac"
    "00000000"
)
GENESIS_HASH = "000000000019d6689c085ae165831e934ff763ae46a2a6c172b3f1b60a8ce26f"
GENESIS_ROOT = "4a5e1e4baab89f3a32518a88c31bc87f618f76673e2cc77ab2127b7afdeda33b"


def decode(spark, folder, lines, **kw):
    return blocks.decoded_block_file(spark, write_lines(folder, lines), **kw)


def test_genesis_block(spark, tmp_folder):
    dec = decode(spark, tmp_folder, [f"0 {GENESIS_HEX}"], detail=True)
    h = blocks.block_headers(dec).collect()
    assert len(h) == 1
    h = h[0]
    assert (h.height, h.block_hash, h.merkle_root) == (0, GENESIS_HASH, GENESIS_ROOT)
    assert (h.version, h.time_seconds, h.bits, h.nonce, h.tx_count) == (1, 1231006505, 486604799, 2083236893, 1)
    assert str(h.block_time) == "2009-01-03 18:15:05"
    txs = tables.transactions(dec)
    tx = txs.collect()[0]
    assert tx.tx_hash == GENESIS_ROOT
    assert len(tx.inputs) == 1 and tx.inputs[0].prev_output_index == 4294967295
    assert len(tx.inputs[0].script_sig) == 77
    assert tx.outputs[0].value == 5000000000 and len(tx.outputs[0].script) == 67
    out = tables.outputs(txs).collect()[0]
    assert out.output_address == "16vnCVoNE3iPshKedcAE51jjP4USoo5twU"
    tmpl = tables.script_addresses_template(txs).collect()[0]
    assert (tmpl.script_type, tmpl.address) == ("p2pk", "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa")
    assert blocks.merkle_root_check(dec).collect()[0].matches


def test_segwit_form_keeps_the_hash(spark, tmp_folder):
    body = GENESIS_HEX[162:]  # the transaction, after header and count
    segwit_tx = body[:8] + "0001" + body[8:-8] + "0120" + "00" * 32 + body[-8:]
    raw = GENESIS_HEX[:162] + segwit_tx
    txs = tables.transactions(decode(spark, tmp_folder, [f"0 {raw}"], detail=True)).collect()
    assert txs[0].tx_hash == GENESIS_ROOT and txs[0].is_segwit
    assert txs[0].inputs[0].witness == [bytearray(32)]
    assert txs[0].total_size - txs[0].stripped_size == 2 + 1 + 1 + 32


@pytest.mark.parametrize("count", ["fd0100", "fe01000000", "ff0100000000000000"])
def test_non_minimal_varints(spark, tmp_folder, count):
    raw = GENESIS_HEX[:160] + count + GENESIS_HEX[162:]
    rows = tables.transaction_ids(tables.transactions(decode(spark, tmp_folder, [f"0 {raw}"]))).collect()
    assert [r.tx_hash for r in rows] == [GENESIS_ROOT]


def test_quarantine_reasons_and_tolerated_lines(spark, tmp_folder):
    lines = [
        "",                                   # blank: skipped
        "   \t",                              # whitespace only: skipped
        f"0 {GENESIS_HEX.upper()}",           # upper case: fine
        f"1 {GENESIS_HEX}abcd",               # junk after the block: fine
        "2",                                  # no hex field
        "3 ",                                 # nothing after the space
        f"x4 {GENESIS_HEX}",                  # height is not an integer
        f"5 {GENESIS_HEX}a",                  # odd length
        f"6 {GENESIS_HEX[:-2]}zz",            # a non-hex character
        f"7 {GENESIS_HEX[:-2]}",              # last byte cut off
    ]
    dec = decode(spark, tmp_folder, lines)
    q = sorted((r.line_no, r.height, r.reason) for r in blocks.quarantine(dec).collect())
    assert q == [(5, 2, "no_hex"), (6, 3, "no_hex"), (7, None, "bad_height"), (8, 5, "odd_length"),
                 (9, 6, "bad_hex"), (10, 7, "truncated")]
    assert sorted(r.height for r in blocks.block_headers(dec).collect()) == [0, 1]


def _random_tx(rng: random.Random, first: bool) -> Tx:
    if first:
        return coinbase(bytes(rng.randrange(256) for _ in range(rng.randrange(0, 40))))
    segwit = rng.random() < 0.5
    ins = [TxIn(bytes(rng.randrange(256) for _ in range(32)).hex(), rng.randrange(0, 2**32),
                bytes(rng.randrange(256) for _ in range(rng.choice([0, 1, 71, 107, 300]))),
                rng.randrange(0, 2**32),
                [bytes(rng.randrange(256) for _ in range(rng.choice([0, 1, 33, 72, 520])))
                 for _ in range(rng.randrange(0, 4))] if segwit else [])
           for _ in range(rng.randrange(1, 5))]
    outs = [TxOut(rng.randrange(0, 2**62), bytes(rng.randrange(256) for _ in range(rng.choice([0, 22, 25, 253, 300]))))
            for _ in range(rng.randrange(0, 5))]
    return Tx(ins, outs, version=rng.randrange(0, 2**32), lock_time=rng.randrange(0, 2**32), segwit=segwit)


def test_round_trip_of_generated_blocks(spark, tmp_folder):
    rng = random.Random(5)
    made = {}
    lines = []
    for height in range(12):
        txs = [_random_tx(rng, i == 0) for i in range(rng.randrange(1, 9))]
        made[height] = txs
        lines.append(line(height, block(txs, time=rng.randrange(0, 2**32), nonce=height,
                                        count_width=rng.choice([None, 3, 5, 9]))))
    got = tables.transactions(decode(spark, tmp_folder, lines, detail=True)).collect()
    assert len(got) == sum(len(t) for t in made.values())
    for r in got:
        tx = made[r.height][r.tx_index]
        assert r.tx_hash == tx.txid()
        assert (r.version, r.lock_time, r.is_segwit) == (tx.version, tx.lock_time, tx.segwit)
        assert r.total_size == len(tx.serialize()) and r.stripped_size == len(tx.stripped())
        assert [(i.prev_tx_hash, i.prev_output_index, bytes(i.script_sig), i.sequence, [bytes(w) for w in i.witness])
                for i in r.inputs] == [(i.prev_hash, i.index, i.script, i.sequence, i.witness) for i in tx.inputs]
        assert [(o.value, bytes(o.script)) for o in r.outputs] == [(o.value, o.script) for o in tx.outputs]


def test_detail_off_keeps_values_and_drops_scripts(spark, tmp_folder):
    txs = [coinbase(b"/pool/"), Tx([TxIn("ab" * 32, 1, b"\x01\x02", 5, [b"\x07"])], [TxOut(9, p2pkh(b"\x22" * 20))],
                                   segwit=True)]
    dec = decode(spark, tmp_folder, [line(3, block(txs))], detail=False)
    r = tables.transactions(dec).where(F.col("tx_index") == 1).collect()[0]
    assert r.inputs[0].script_sig == bytearray() and r.inputs[0].witness == []
    assert r.outputs[0].value == 9 and bytes(r.outputs[0].script) == p2pkh(b"\x22" * 20)
    assert r.tx_hash == txs[1].txid()


def test_text_source_numbers_lines(spark, tmp_folder):
    import os

    path = os.path.join(tmp_folder, "blocks.txt")
    with open(path, "w") as f:
        f.write("\n".join(["", f"0 {GENESIS_HEX}", "junk"]) + "\n")
    dec = blocks.decoded_block_file(spark, path, fmt="text")
    assert [(r.line_no, r.reason) for r in blocks.quarantine(dec).collect()] == [(3, "no_hex")]
