"""Base58Check addresses, HASH160 and locking-script templates as column functions.

Checksums use Spark's built-in ``sha2`` so they stay in the JVM.  Two steps
have no built-in: the radix change to and from Base58, and RIPEMD-160.  They
are small Arrow-batched pandas UDFs over one column each.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satlake.session import ship_package

#: The Bitcoin Base58 alphabet (no 0, O, I or l).
B58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_B58_INDEX = {c: i for i, c in enumerate(B58_ALPHABET)}

#: Version bytes of Base58Check addresses: pay-to-key-hash and pay-to-script-hash.
VERSION_P2PKH = 0
VERSION_P2SH = 5

#: Script templates recognised by :func:`script_type`.
SCRIPT_TYPES = ("p2pkh", "p2sh", "p2wpkh", "p2wsh", "p2tr", "p2pk", "op_return", "other")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def b58encode(data: bytes) -> str:
    """Base58 text of ``data``; each leading zero byte becomes a ``'1'``."""
    n = int.from_bytes(data, "big")
    digits = []
    while n:
        n, r = divmod(n, 58)
        digits.append(B58_ALPHABET[r])
    pad = len(data) - len(data.lstrip(b"\x00"))
    return "1" * pad + "".join(reversed(digits))


def b58decode(text: str) -> bytes | None:
    """Bytes of Base58 ``text``; None if a character is outside the alphabet."""
    n = 0
    for ch in text:
        digit = _B58_INDEX.get(ch)
        if digit is None:
            return None
        n = n * 58 + digit
    pad = len(text) - len(text.lstrip("1"))
    body = n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b""
    return b"\x00" * pad + body


def _ripemd160(data: bytes) -> bytes:
    try:
        h = hashlib.new("ripemd160")
    except ValueError:  # OpenSSL builds without legacy digests
        from satlake.functions.ripemd import ripemd160
        return ripemd160(data)
    h.update(data)
    return h.digest()


_B58_CODES = None
_LIMB_BYTES = 28      # up to 25 input bytes, padded on the left to whole 32-bit limbs
_B58_DIGITS = 35      # enough digits for any value below 256**25
_CHUNK = 58 ** 5      # five digits per long-division pass


def b58encode_many(values: list) -> list:
    """Base58 text of many byte strings at once (None stays None).

    Values of up to 25 bytes go through a numpy long division: each row is a
    number in seven 32-bit limbs, divided by 58**5 seven times, every pass
    giving five digits for all rows together.  Longer values use
    :func:`b58encode`.
    """
    import numpy as np

    global _B58_CODES
    if _B58_CODES is None:
        _B58_CODES = np.frombuffer(B58_ALPHABET.encode(), dtype=np.uint8)
    out: list = [None] * len(values)
    rows = [i for i, v in enumerate(values) if v is not None and len(v) <= 25]
    for i, v in enumerate(values):
        if v is not None and len(v) > 25:
            out[i] = b58encode(bytes(v))
    if not rows:
        return out
    n = len(rows)
    lengths = np.fromiter((len(values[i]) for i in rows), dtype=np.int64, count=n)
    flat = np.frombuffer(b"".join(bytes(values[i]) for i in rows), dtype=np.uint8)
    padded = np.zeros((n, _LIMB_BYTES), dtype=np.uint8)
    if flat.size:
        row_of = np.repeat(np.arange(n), lengths)
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        col_of = _LIMB_BYTES - np.repeat(lengths, lengths) + (np.arange(flat.size) - starts)
        padded[row_of, col_of] = flat
    limbs = padded.reshape(n, _LIMB_BYTES // 4, 4).astype(np.uint64)
    limbs = (limbs[:, :, 0] << np.uint64(24)) | (limbs[:, :, 1] << np.uint64(16)) | \
        (limbs[:, :, 2] << np.uint64(8)) | limbs[:, :, 3]
    digits = np.zeros((n, _B58_DIGITS), dtype=np.uint8)
    chunk = np.uint64(_CHUNK)
    for p in range(_B58_DIGITS // 5):
        rem = np.zeros(n, dtype=np.uint64)
        for j in range(limbs.shape[1]):
            cur = (rem << np.uint64(32)) | limbs[:, j]
            limbs[:, j] = cur // chunk
            rem = cur % chunk
        for k in range(5):
            digits[:, _B58_DIGITS - 1 - (p * 5 + k)] = (rem % np.uint64(58)).astype(np.uint8)
            rem //= np.uint64(58)
    nonzero = digits != 0
    first_digit = np.where(nonzero.any(axis=1), nonzero.argmax(axis=1), _B58_DIGITS)
    nz_bytes = padded != 0
    first_byte = np.where(nz_bytes.any(axis=1), nz_bytes.argmax(axis=1), _LIMB_BYTES)
    zeros = np.minimum(first_byte - (_LIMB_BYTES - lengths), lengths)
    text = _B58_CODES[digits].tobytes().decode("ascii")
    for r, i in enumerate(rows):
        out[i] = "1" * int(zeros[r]) + text[r * _B58_DIGITS + int(first_digit[r]):(r + 1) * _B58_DIGITS]
    return out


def _b58encode_series(s: pd.Series) -> pd.Series:
    return pd.Series(b58encode_many(s.tolist()), index=s.index, dtype=object)


def _b58decode_series(s: pd.Series) -> pd.Series:
    return s.map(lambda t: None if t is None else b58decode(t))


def _ripemd160_series(s: pd.Series) -> pd.Series:
    return s.map(lambda b: None if b is None else _ripemd160(bytes(b)))


_b58encode_udf = F.pandas_udf(_b58encode_series, T.StringType())
_b58decode_udf = F.pandas_udf(_b58decode_series, T.BinaryType())
_ripemd160_udf = F.pandas_udf(_ripemd160_series, T.BinaryType())


def sha256d(data) -> Column:
    """SHA-256 applied twice, as binary."""
    return F.unhex(F.sha2(F.unhex(F.sha2(_col(data), 256)), 256))


def base58_encode(data) -> Column:
    """Base58 text of a binary column (no checksum added)."""
    ship_package()
    return _b58encode_udf(_col(data))


def base58_decode(text) -> Column:
    """Bytes of a Base58 text column; null when a character is not in the alphabet."""
    ship_package()
    return _b58decode_udf(_col(text))


def base58check(payload, version: int | Column = VERSION_P2PKH) -> Column:
    """Base58Check address: version byte, payload, first 4 bytes of the double SHA-256.

    A null payload gives null.  The payload is used as it is, whatever its length.
    """
    ver = version if isinstance(version, Column) else F.lit(bytes([version]))
    body = F.concat(ver, _col(payload))
    return base58_encode(F.concat(body, F.substring(sha256d(body), 1, 4)))


def hash160(data) -> Column:
    """RIPEMD-160 of SHA-256, as binary (the key hash used by addresses)."""
    ship_package()
    return _ripemd160_udf(F.unhex(F.sha2(_col(data), 256)))


def decode_base58check(text) -> Column:
    """Decode an address to ``struct<version int, hash160 binary>``; null when invalid.

    Valid means: every character in the alphabet, exactly 25 bytes, and a last
    4 bytes equal to the first 4 of the double SHA-256 of the first 21.  Text is
    taken as it is (no trimming or case folding).
    """
    raw = base58_decode(text)
    valid = ((F.length(raw) == 25)
             & (F.substring(raw, 22, 4) == F.substring(sha256d(F.substring(raw, 1, 21)), 1, 4)))
    return F.when(valid, F.struct(
        F.conv(F.hex(F.substring(raw, 1, 1)), 16, 10).cast("int").alias("version"),
        F.substring(raw, 2, 20).alias("hash160"),
    ))


def scan_payload(script) -> Column:
    """Up to 20 bytes after the first 0x14 byte of a script, or its first 20 bytes.

    Bytes are scanned, not hex digits: the script's hex is split into byte
    pairs and the pair ``14`` is looked up, so ``0140`` has no 0x14 byte.
    Short scripts give short (possibly empty) payloads.
    """
    s = _col(script)
    pos = F.array_position(F.regexp_extract_all(F.hex(s), F.lit("(..)"), 1), "14")
    return F.substring(s, (pos + 1).cast("int"), 20)


def scan_address(script) -> Column:
    """The address label of a locking script: version 0 Base58Check of :func:`scan_payload`.

    This is right for pay-to-key-hash scripts only; other scripts get a label
    that is stable and unique enough to group by, but is not their address.
    """
    return base58check(scan_payload(script), VERSION_P2PKH)


def _hexs(script) -> Column:
    return F.lower(F.hex(_col(script)))


def script_type(script) -> Column:
    """Standard template of a locking script (see :data:`SCRIPT_TYPES`); exact lengths."""
    h = _hexs(script)
    n = F.length(_col(script))
    return (F.when((n == 25) & h.startswith("76a914") & h.endswith("88ac"), "p2pkh")
            .when((n == 23) & h.startswith("a914") & h.endswith("87"), "p2sh")
            .when((n == 22) & h.startswith("0014"), "p2wpkh")
            .when((n == 34) & h.startswith("0020"), "p2wsh")
            .when((n == 34) & h.startswith("5120"), "p2tr")
            .when(((n == 35) & h.startswith("21") | (n == 67) & h.startswith("41")) & h.endswith("ac"), "p2pk")
            .when(h.startswith("6a"), "op_return")
            .otherwise("other"))


def template_hash(script, kind) -> Column:
    """The 20-byte hash a p2pkh, p2sh or p2wpkh script pays, else null."""
    s, k = _col(script), _col(kind)
    return (F.when(k == "p2pkh", F.substring(s, 4, 20))
            .when(k == "p2sh", F.substring(s, 3, 20))
            .when(k == "p2wpkh", F.substring(s, 3, 20)))


def p2pk_key(script, kind) -> Column:
    """The public key pushed by a p2pk script, else null."""
    s, k = _col(script), _col(kind)
    return F.when(k == "p2pk", F.substring(s, F.lit(2), F.length(s) - 2))


def template_version_hash(script, kind) -> Column:
    """``struct<version int, hash160 binary>`` of the Base58 address a script has, else null.

    p2pkh gives version 0 with its hash, p2sh version 5 with its hash, p2pk
    version 0 with the HASH160 of its key; other templates have none.
    """
    s, k = _col(script), _col(kind)
    h = (F.when(k == "p2pkh", F.substring(s, 4, 20))
         .when(k == "p2sh", F.substring(s, 3, 20))
         .when(k == "p2pk", hash160(p2pk_key(s, k))))
    v = F.when(k == "p2sh", F.lit(VERSION_P2SH)).when(k.isin("p2pkh", "p2pk"), F.lit(VERSION_P2PKH))
    return F.when(v.isNotNull(), F.struct(v.alias("version"), h.alias("hash160")))


def template_address(script, kind) -> Column:
    """Correct Base58Check address of p2pkh, p2sh and p2pk scripts; null for other types."""
    vh = template_version_hash(script, kind)
    ver = F.unhex(F.lpad(F.hex(vh["version"]), 2, "0"))
    return base58check(vh["hash160"], ver)


# ---------------------------------------------------------------- table-level forms


def with_script_address(df, col: str = "script", address_mode: str = "scan", out: str = "address"):
    """Add an address column for a locking-script column.

    ``scan`` is the label of the original export format (never null);
    ``template`` is the correct Base58 address of p2pkh, p2sh and p2pk
    scripts and null otherwise.
    """
    if address_mode == "scan":
        return df.withColumn(out, scan_address(col))
    if address_mode == "template":
        return df.withColumn(out, template_address(col, script_type(col)))
    raise ValueError(f"unknown address_mode {address_mode!r}")


def hash160_to_addresses(df, col: str = "hash160", version: int = VERSION_P2PKH, out: str = "address"):
    """Add the Base58Check address of a 20-byte hash column (binary)."""
    return df.withColumn(out, base58check(col, version))


def pubkeys_to_addresses(df, col: str = "public_key", version: int = VERSION_P2PKH):
    """Add ``hash160`` (RIPEMD-160 of SHA-256, binary) and ``address`` for a public-key column."""
    return (df.withColumn("hash160", hash160(col))
            .withColumn("address", base58check("hash160", version)))


def addresses_to_hash160(df, col: str = "address"):
    """Add ``version`` and ``hash160`` (binary) decoded from an address column; null when invalid."""
    d = decode_base58check(col)
    return df.withColumn("version", d["version"]).withColumn("hash160", d["hash160"])
