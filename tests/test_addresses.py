"""Base58Check, HASH160 and script address vectors."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from satlake.functions import addresses as A
from satlake.functions.ripemd import ripemd160

H = "5cc87f4a3fdfe3a2346b6953267ca867282630d3"

# (locking script hex, scan address, template address)
SCRIPT_VECTORS = [
    ("76a914" + H + "88ac", "19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT", "19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT"),
    ("a914" + H + "87", "19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT", "3A9cGz1Nqq7LFVfS9p3MTwzXRCHP6yHLP1"),
    ("0014" + H, "19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT", None),
    ("6a", "1Cy7de7u", None),
    ("", "1Wh4bh", None),
    ("0140", "1dBQUEM5", None),
    ("014014aabb", "12U28G76Dv", None),
]


def test_script_vectors(spark):
    df = spark.createDataFrame([(bytes.fromhex(s),) for s, _, _ in SCRIPT_VECTORS], "script binary")
    got = df.select(A.scan_address("script").alias("scan"),
                    A.template_address("script", A.script_type("script")).alias("tmpl")).collect()
    assert [(r.scan, r.tmpl) for r in got] == [(s, t) for _, s, t in SCRIPT_VECTORS]


def test_second_hash_and_genesis_key(spark):
    key = bytes.fromhex("04678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb649f6bc3f4cef38c4f35"
                        "504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5f")
    df = spark.createDataFrame([(bytes.fromhex("991fd9bf50ad8d6a551efceb5c228d21bcc0fe92"), key)], "h binary, k binary")
    r = df.select(A.base58check("h").alias("a"), F.hex(A.hash160("k")).alias("kh"),
                  A.base58check(A.hash160("k")).alias("ka")).collect()[0]
    assert r.a == "1ExeYNH35c2aKBpoEnth1SyWZthrff5CyJ"
    assert r.kh.lower() == "62e907b15cbf27d5425399ebf6f0fb50ebb88f18"
    assert r.ka == "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"


@pytest.mark.parametrize("text, expected", [
    ("19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT", (0, H)),
    ("3A9cGz1Nqq7LFVfS9p3MTwzXRCHP6yHLP1", (5, H)),
    ("19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViu", None),     # checksum broken
    ("19TbMSWwHvnxAKy12iNm3KdbGfzfaMFVi", None),      # cut short
    ("19TbMSWwHvnxAKy12iNm3KdbGfzfaMFVi0", None),     # forbidden character
    ("19tbmswwhvnxaky12inm3kdbgfzfamfvit", None),     # case changed
    ("bc1qw508d6qejxtdg4y5r3zarvary0c5xw7kv8f3t4", None),
    ("", None),
])
def test_decode_base58check(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a string")
    r = df.select(A.decode_base58check("a").alias("d")).collect()[0].d
    got = None if r is None else (r.version, bytes(r.hash160).hex())
    assert got == expected


def test_base58_round_trip():
    for n in range(0, 40):
        data = b"\x00" * (n % 4) + os.urandom(n)
        assert A.b58decode(A.b58encode(data)) == data


def test_ripemd_fallback_matches_hashlib():
    try:
        hashlib.new("ripemd160")
    except ValueError:
        pytest.skip("hashlib has no RIPEMD-160 here")
    for n in (0, 3, 55, 56, 64, 119, 1000):
        data = os.urandom(n)
        assert ripemd160(data) == hashlib.new("ripemd160", data).digest()


def test_vectorized_base58_matches_the_plain_one():
    import random

    rng = random.Random(9)
    values = [None, b"", b"\x00", b"\x00" * 25, b"\xff" * 25, b"\x00\x00\x01", os.urandom(30)]
    values += [b"\x00" * rng.randrange(0, 4) + os.urandom(rng.randrange(0, 23)) for _ in range(3000)]
    assert A.b58encode_many(values) == [None if v is None else A.b58encode(v) for v in values]
