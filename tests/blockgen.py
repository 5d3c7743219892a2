"""Serialize blocks and transactions to the wire format, for round-trip tests."""

from __future__ import annotations

import hashlib
import os
import struct
from dataclasses import dataclass, field


def varint(n: int, width: int | None = None) -> bytes:
    """Encode ``n`` as a varint; ``width`` forces a (possibly non-minimal) 1/3/5/9-byte form."""
    if width is None:
        width = 1 if n < 0xFD else 3 if n <= 0xFFFF else 5 if n <= 0xFFFFFFFF else 9
    if width == 1:
        return bytes([n])
    if width == 3:
        return b"\xfd" + struct.pack("<H", n)
    if width == 5:
        return b"\xfe" + struct.pack("<I", n)
    return b"\xff" + struct.pack("<Q", n)


def dsha(b: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(b).digest()).digest()


@dataclass
class TxIn:
    prev_hash: str  # display order hex
    index: int
    script: bytes = b""
    sequence: int = 0xFFFFFFFF
    witness: list[bytes] = field(default_factory=list)


@dataclass
class TxOut:
    value: int
    script: bytes


@dataclass
class Tx:
    inputs: list[TxIn]
    outputs: list[TxOut]
    version: int = 1
    lock_time: int = 0
    segwit: bool = False

    def _body(self, with_witness: bool) -> bytes:
        out = struct.pack("<I", self.version)
        if with_witness and self.segwit:
            out += b"\x00\x01"
        out += varint(len(self.inputs))
        for i in self.inputs:
            out += bytes.fromhex(i.prev_hash)[::-1] + struct.pack("<I", i.index)
            out += varint(len(i.script)) + i.script + struct.pack("<I", i.sequence)
        out += varint(len(self.outputs))
        for o in self.outputs:
            out += struct.pack("<Q", o.value) + varint(len(o.script)) + o.script
        if with_witness and self.segwit:
            for i in self.inputs:
                out += varint(len(i.witness))
                for item in i.witness:
                    out += varint(len(item)) + item
        return out + struct.pack("<I", self.lock_time)

    def serialize(self) -> bytes:
        return self._body(True)

    def stripped(self) -> bytes:
        return self._body(False)

    def txid(self) -> str:
        return dsha(self.stripped())[::-1].hex()


def merkle(txids: list[str]) -> bytes:
    level = [bytes.fromhex(t)[::-1] for t in txids]
    while len(level) > 1:
        if len(level) % 2:
            level.append(level[-1])
        level = [dsha(level[i] + level[i + 1]) for i in range(0, len(level), 2)]
    return level[0]


def block(txs: list[Tx], time: int = 1231006505, prev: str = "00" * 32, bits: int = 486604799,
          nonce: int = 0, count_width: int | None = None, version: int = 1) -> bytes:
    root = merkle([t.txid() for t in txs]) if txs else b"\x00" * 32
    header = (struct.pack("<I", version) + bytes.fromhex(prev)[::-1] + root
              + struct.pack("<III", time, bits, nonce))
    return header + varint(len(txs), count_width) + b"".join(t.serialize() for t in txs)


def line(height: int, raw: bytes) -> str:
    return f"{height} {raw.hex()}"


def p2pkh(h: bytes) -> bytes:
    return bytes.fromhex("76a914") + h + bytes.fromhex("88ac")


def coinbase(tag: bytes = b"", value: int = 5000000000, script: bytes | None = None) -> Tx:
    return Tx([TxIn("00" * 32, 0xFFFFFFFF, tag)], [TxOut(value, script or p2pkh(b"\x11" * 20))])


def write_lines(folder: str, lines: list[str], name: str = "block_lines.parquet") -> str:
    """Write text lines as a one-file Parquet table with a ``line`` column, in order."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = os.path.join(folder, name)
    pq.write_table(pa.table({"line": pa.array(lines, pa.string())}), path)
    return path
