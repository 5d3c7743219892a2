"""Brute-force, single-process versions of the ledger queries, for comparison in tests.

Everything here works on plain Python rows: the decoded transactions (taken
from the decoder, which has its own round-trip tests) and the Parquet tables
read with pyarrow.  Nothing here imports the library's query code.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pyarrow.parquet as pq

ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
ZERO = "0" * 64


def dsha(b: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(b).digest()).digest()


def b58(b: bytes) -> str:
    n = int.from_bytes(b, "big")
    s = ""
    while n > 0:
        n, r = divmod(n, 58)
        s = ALPHABET[r] + s
    return "1" * (len(b) - len(b.lstrip(b"\0"))) + s


def b58check(version: int, payload: bytes) -> str:
    body = bytes([version]) + payload
    return b58(body + dsha(body)[:4])


def b58check_decode(text):
    if text is None or text == "":
        return None
    n = 0
    for ch in text:
        if ch not in ALPHABET:
            return None
        n = n * 58 + ALPHABET.index(ch)
    raw = b"\0" * (len(text) - len(text.lstrip("1"))) + (n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b"")
    if len(raw) != 25 or dsha(raw[:21])[:4] != raw[21:]:
        return None
    return raw[0], raw[1:21]


def hash160(b: bytes) -> bytes:
    return hashlib.new("ripemd160", hashlib.sha256(b).digest()).digest()


def scan_label(script: bytes) -> str:
    i = script.find(b"\x14")
    payload = script[i + 1:i + 21] if i >= 0 else script[:20]
    return b58check(0, payload)


def script_type(s: bytes) -> str:
    n = len(s)
    if n == 25 and s[:3] == b"\x76\xa9\x14" and s[-2:] == b"\x88\xac":
        return "p2pkh"
    if n == 23 and s[:2] == b"\xa9\x14" and s[-1:] == b"\x87":
        return "p2sh"
    if n == 22 and s[:2] == b"\x00\x14":
        return "p2wpkh"
    if n == 34 and s[:2] == b"\x00\x20":
        return "p2wsh"
    if n == 34 and s[:2] == b"\x51\x20":
        return "p2tr"
    if ((n == 35 and s[0] == 0x21) or (n == 67 and s[0] == 0x41)) and s[-1] == 0xAC:
        return "p2pk"
    if n >= 1 and s[0] == 0x6A:
        return "op_return"
    return "other"


def template_version_hash(s: bytes):
    t = script_type(s)
    if t == "p2pkh":
        return 0, s[3:23]
    if t == "p2sh":
        return 5, s[2:22]
    if t == "p2pk":
        return 0, hash160(s[1:-1])
    return None


def read_table(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


class Model:
    """The ledger of one data folder, computed row by row."""

    def __init__(self, tx_rows: list, data_dir: str):
        # tx_rows: Rows of satlake.operators.tables.transactions (repeats kept).
        self.all_txs = tx_rows
        best = {}
        for r in tx_rows:
            key = (r.height, r.block_hash, r.tx_index, r.line_no)
            if r.tx_hash not in best or key < best[r.tx_hash][0]:
                best[r.tx_hash] = (key, r)
        self.ledger = [v[1] for v in best.values()]
        self.prior_outputs = read_table(f"{data_dir}/prior_outputs.parquet")
        self.prior_inputs = read_table(f"{data_dir}/prior_inputs.parquet")
        self.watch_addresses = read_table(f"{data_dir}/watch_addresses.parquet")
        self.watch_keys = read_table(f"{data_dir}/watch_keys.parquet")

    # ------------------------------------------------------------ history
    def ledger_outputs(self):
        for t in self.ledger:
            for i, o in enumerate(t.outputs):
                yield dict(tx_hash=t.tx_hash, output_index=i, output_value=o.value, script=bytes(o.script),
                           output_address=scan_label(bytes(o.script)), height=t.height, block_time=t.block_time)

    def history(self):
        h = {}
        for o in self.ledger_outputs():
            h[(o["tx_hash"], o["output_index"])] = (o["output_value"], o["output_address"], "block")
        for o in self.prior_outputs:
            h.setdefault((o["tx_hash"], o["output_index"]), (o["output_value"], o["output_address"], "prior"))
        return h

    def resolved(self):
        h = self.history()
        out = []
        for t in self.ledger:
            for i, inp in enumerate(t.inputs):
                v = h.get((inp.prev_tx_hash, inp.prev_output_index))
                out.append(dict(tx_hash=t.tx_hash, input_index=i, prev_tx_hash=inp.prev_tx_hash,
                                prev_output_index=inp.prev_output_index, time=t.block_time, height=t.height,
                                input_value=v[0] if v else None, input_address=v[1] if v else None,
                                source=v[2] if v else None))
        return out

    def ledger_flows(self):
        ins = defaultdict(list)
        for r in self.resolved():
            if r["input_value"] is not None:
                ins[r["tx_hash"]].append(r)
        outs = defaultdict(list)
        for o in self.ledger_outputs():
            if o["output_value"] > 0:
                outs[o["tx_hash"]].append(o)
        rows = []
        for tx, ii in ins.items():
            s = sum(r["input_value"] for r in ii)
            if s == 0:
                continue
            for r in ii:
                for o in outs.get(tx, []):
                    rows.append((r["input_address"], o["output_address"],
                                 float(r["input_value"]) * float(o["output_value"]) / float(s), tx, r["height"],
                                 r["time"]))
        return rows

    def utxo_set(self):
        spent = {(i.prev_tx_hash, i.prev_output_index) for t in self.ledger for i in t.inputs}
        return [(k[0], k[1], v[0], v[1], v[2]) for k, v in self.history().items() if v[0] > 0 and k not in spent]

    def fee_rates(self):
        per = defaultdict(list)
        for r in self.resolved():
            per[r["tx_hash"]].append(r["input_value"])
        rows = []
        for t in self.ledger:
            vals = per.get(t.tx_hash, [])
            if not vals or any(v is None for v in vals):
                continue
            it, ot = sum(vals), sum(o.value for o in t.outputs)
            vsize = math.ceil((3 * t.stripped_size + t.total_size) / 4)
            rows.append((t.tx_hash, t.height, it, ot, it - ot, vsize, (it - ot) / vsize))
        return rows

    # ------------------------------------------------------------ watch lists
    def watch_entries(self):
        out = []
        for w in self.watch_addresses:
            a = w["address"]
            if a is None:
                continue
            a = a.strip()
            d = b58check_decode(a)
            if d is not None:
                out.append((w["watch_id"], a, d[0], d[1]))
        return out

    def watch_hits(self):
        by_key = defaultdict(list)
        for wid, _, ver, h in self.watch_entries():
            by_key[(ver, h)].append(wid)
        rows = []
        for o in self.ledger_outputs():
            vh = template_version_hash(o["script"])
            if vh is None:
                continue
            for wid in by_key.get(vh, []):
                rows.append((wid, o["tx_hash"], o["output_index"], o["output_value"], o["height"], o["block_time"]))
        return rows

    def key_activity(self):
        scripts = defaultdict(list)
        for k in self.watch_keys:
            key = k["public_key"]
            if key is None or len(key) == 0:
                continue
            h = hash160(key)
            scripts[b"\x76\xa9\x14" + h + b"\x88\xac"].append((k["key_id"], "p2pkh"))
            scripts[b"\x00\x14" + h].append((k["key_id"], "p2wpkh"))
            scripts[bytes([len(key)]) + key + b"\xac"].append((k["key_id"], "p2pk"))
        rows = []
        for o in self.ledger_outputs():
            for kid, kind in scripts.get(o["script"], []):
                rows.append((kid, o["tx_hash"], o["output_index"], kind, o["output_value"], o["block_time"]))
        return rows

    # ------------------------------------------------------------ graphs
    def ancestry_depth(self):
        ids = {t.tx_hash for t in self.ledger}
        parents = {t.tx_hash: {i.prev_tx_hash for i in t.inputs if i.prev_tx_hash in ids} for t in self.ledger}
        memo = {}

        def depth(tx):
            stack = [tx]
            while stack:
                cur = stack[-1]
                todo = [p for p in parents[cur] if p not in memo]
                if todo:
                    stack.extend(todo)
                    continue
                memo[cur] = 1 + max((memo[p] for p in parents[cur]), default=-1)
                stack.pop()
            return memo[tx]

        return [(t.tx_hash, t.height, depth(t.tx_hash), len(parents[t.tx_hash])) for t in self.ledger]

    def clusters(self):
        parent = {}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        by_tx = defaultdict(set)
        for r in self.resolved():
            if r["input_address"] is not None:
                by_tx[r["tx_hash"]].add(r["input_address"])
        for addrs in by_tx.values():
            for a in addrs:
                parent.setdefault(a, a)
            addrs = sorted(addrs)
            for a in addrs[1:]:
                ra, rb = find(a), find(addrs[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
        groups = defaultdict(list)
        for a in parent:
            groups[find(a)].append(a)
        rows = []
        for members in groups.values():
            cid = min(members)
            rows.extend((a, cid, len(members)) for a in members)
        return rows
