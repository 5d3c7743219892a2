"""SentencePiece encoding and decoding that also splits single giant texts over many tasks.

Short texts are encoded whole.  Long ones are cut into chunks, and a piece may
reach over a cut.  So a chunk gives, for every piece that may cover its first
cut and every piece that may cover its last, the best score of an encoding that
leads from one to the other, or minus infinity if none does.  These matrices
combine associatively (max-plus products), first within blocks of chunks, then
over the blocks.  The best path tells where each chunk's own pieces begin and
end, and every chunk is then encoded alone.  The ids are those of the whole text.

Scores are those of the pieces in a unigram model, where any two pieces may
adjoin.  A BPE model merges pairs instead of adding scores.  Which of its pieces
can stand next to each other depends on those two alone; every allowed path scores 0,
and only one leads through the whole text.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from satlake.llm import text as tx
from satlake.session import ship_package

CHUNK_CHARS = 1 << 15
#: Chunks whose matrices one task combines; a text of 2 GB, the longest Spark holds, has fewer than its square.
BLOCK_CHUNKS = 1 << 8
SPACE = "▁"
#: Stands for a space mark that the text itself contains; no valid text has a lone surrogate.
_LITERAL = "\ud800"
#: Words whose ids a worker remembers, about 200 bytes each.
CACHED_WORDS = 1 << 18
_WORD = re.compile(f"{_LITERAL}|{SPACE}*[^{SPACE}{_LITERAL}]+|{SPACE}+")
_WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
_START = [("", 0)]
_MODEL_TYPES = sentencepiece_model_pb2.TrainerSpec
#: How much less than the rarest piece an unknown character scores in a unigram model.
_UNKNOWN_PENALTY = 10


class PieceModel:
    """A SentencePiece model that takes texts with space marks and tells which pieces fit together."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        self.model = SentencePieceProcessor(model_proto=serialized)
        ids = range(self.model.get_piece_size())
        texts = {i: self.model.id_to_piece(i) for i in ids
                 if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.pieces = set(texts.values())
        self.longest = max(map(len, self.pieces))
        self.bytes = {i: p.replace(SPACE, " ").encode() for i, p in texts.items()}
        byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.model.is_byte, byte_ids)) or any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model needs a piece for every byte, and no piece with a space inside")
        self.bytes |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.scores = self._piece_scores(texts)
        self.words = {_LITERAL: np.array([byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()}
        self.fitting: dict[tuple[str, str], bool] = {}

    def _piece_scores(self, texts: dict[int, str]) -> defaultdict[str, float] | None:
        """The score of each piece of a unigram model, and of unknown characters; None for a BPE model."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.serialized)
        if proto.trainer_spec.model_type == _MODEL_TYPES.BPE:
            return None
        normal = {i for i, piece in enumerate(proto.pieces) if piece.type == piece.NORMAL}
        if proto.trainer_spec.model_type != _MODEL_TYPES.UNIGRAM or not normal.issuperset(texts):
            raise ValueError("only BPE models and unigram models without pieces of the user's own are supported")
        unknown = min(proto.pieces[i].score for i in normal) - _UNKNOWN_PENALTY
        return defaultdict(lambda: unknown, {piece: proto.pieces[i].score for i, piece in texts.items()})

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Read a model file; its option to put a space before every text is taken over by :func:`encode_texts`."""
        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            proto.ParseFromString(file.read())
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        return cls(proto.SerializeToString())

    def __reduce__(self):
        return PieceModel, (self.serialized,)

    def encode_all(self, marked: list[str]) -> list[np.ndarray]:
        """The ids of texts in which :func:`marks` has replaced the spaces.

        No piece reaches into the next word, so each distinct word is encoded once and kept for later texts.
        """
        if len(self.words) > CACHED_WORDS:
            self.words = {_LITERAL: self.words[_LITERAL]}
        texts, known = [_WORD.findall(text) for text in marked], self.words
        new = list({word for words in texts for word in words if word not in known})
        known.update(zip(new, (np.array(ids, np.int32).tobytes() for ids in self.model.encode(new, num_threads=1))))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in texts]

    def encode(self, marked: str) -> np.ndarray:
        """The ids of one text."""
        return self.encode_all([marked])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``; an empty ``left`` asks for ``right`` as a piece of its own."""
        if self.scores is not None:
            return True
        if (known := self.fitting.get((left, right))) is None:
            if len(self.fitting) > 1 << 20:
                self.fitting.clear()
            if left:
                apart = b"".join(self.encode(part).tobytes() for part in (left, right))
                known = self.encode(left + right).tobytes() == apart
            else:
                known = len(right) == 1 or len(self.encode(right)) == 1
            self.fitting[left, right] = known
        return known

    def starting(self, text: str, at: int) -> list[str]:
        """The pieces that may begin at a position; a character without a piece is one too."""
        found = (text[at:end] for end in range(at + 1, min(at + self.longest, len(text)) + 1))
        return [p for p in found if (len(p) == 1 or p in self.pieces) and self.fits("", p)]

    def crossing(self, behind: str, ahead: str) -> list[tuple[str, int]]:
        """The pieces that may cover or touch the cut between two texts, and how many characters of each lie ahead."""
        behind, ahead = behind[-self.longest:], ahead[:self.longest]
        return [(p, at + len(p) - len(behind)) for at in range(len(behind)) for p in self.starting(behind + ahead, at)
                if at + len(p) >= len(behind)]

    def walk(self, text: str, begins: list[tuple[str, int]], stop: int) -> dict[tuple[str, int], np.ndarray]:
        """Every piece that can be the first to reach ``stop``, and the best score of a path to it from each of ``begins``."""
        reached: dict[int, dict[str, np.ndarray]] = defaultdict(dict)
        for k, (piece, taken) in enumerate(begins):
            reached[taken].setdefault(piece, np.full(len(begins), -np.inf))[k] = 0
        for at in range(stop):
            if before := reached.pop(at, None):
                for piece in self.starting(text, at):
                    open_ = [m for left, m in before.items() if not left or self.fits(left, piece)]
                    if open_:
                        end, best = reached[at + len(piece)], np.maximum.reduce(open_)
                        best = best + self.scores[piece] if self.scores is not None else best
                        end[piece] = np.maximum(best, end.get(piece, best))
        return {(piece, at - stop): scores for at, ends in reached.items() for piece, scores in ends.items()}

    def transfer(self, behind: str, marked: str, ahead: str) -> tuple[np.ndarray, list[int], list[int]]:
        """A chunk's matrix, and the characters taken over the cut by the pieces of its rows and its columns."""
        begins = self.crossing(behind, marked) if behind else _START
        leaves = self.crossing(marked, ahead) if ahead else _START
        text, n = marked + ahead[:self.longest], len(marked)
        first = 0 if behind[-1:] not in ("", SPACE) and marked[:1] == SPACE else None
        starts, nowhere = [m.start() for m in _WORD_START.finditer(marked)], np.full(len(begins), -np.inf)
        first, last = (first if first is not None else starts[0] if starts else None), (starts[-1] if starts else first)
        if first is None:
            found = self.walk(text, begins, n)
        else:
            # Every path passes the starts of words, so only the parts before the first and after the last one differ.
            into = np.maximum.reduce([m for (_, over), m in self.walk(text, begins, first).items() if over == 0] or [nowhere])
            found = {leave: into + m[0] for leave, m in self.walk(text[last:], _START, n - last).items()}
        if not ahead:
            found = {_START[0]: np.maximum.reduce([m for (_, over), m in found.items() if over == 0])}
        return np.array([found.get(leave, nowhere) for leave in leaves]).T, [t for _, t in begins], [t for _, t in leaves]


def marks(text: str) -> str:
    """``text`` with space marks for its spaces."""
    return text.replace(SPACE, _LITERAL).replace(" ", SPACE)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: the matrix of two neighbouring runs of chunks."""
    return (a[:, :, None] + b[None]).max(axis=1)


def boundary_states(matrices: list[np.ndarray], entry: int, leave: int) -> list[int]:
    """Characters taken over each boundary, first and last included, on the best path from ``entry`` to ``leave``."""
    start = np.full(len(matrices[0]), -np.inf)
    start[entry] = 0
    reached = [start]
    for m in matrices:
        reached.append((reached[-1][:, None] + m).max(axis=0))
    if reached[-1][leave] == -np.inf:
        raise ValueError("no encoding leads through all chunks")
    states = [leave]
    for k in range(len(matrices) - 1, -1, -1):
        states.append(int(np.argmax(reached[k] + matrices[k][:, states[-1]])))
    return states[::-1]


def _ids_column(rows: list[np.ndarray | None]) -> pa.Array:
    ends = np.cumsum([0] + [0 if ids is None else len(ids) for ids in rows])
    flat = np.concatenate([np.zeros(0, np.int32), *(ids for ids in rows if ids is not None)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()),
                                    mask=pa.array([ids is None for ids in rows], pa.bool_()))


def _encoder(model):
    """A function for ``mapInArrow``: encode whole texts, or chunks between the pieces found to cover their cuts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model.value
        for batch in tx.pieces(batches, "text"):
            marked, begin, end = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("chunk", "text", "ahead", "taken", "over"))
            for chunk, text, ahead, taken, over in zip(*columns):
                own = (text or "")[taken:] + ahead[:over]
                first = chunk * CHUNK_CHARS + taken
                marked.append((SPACE if chunk == 0 and own else "") + marks(own))
                begin.append(first)
                end.append(first + len(own))
            missing = batch.column("text").is_null().to_pylist()
            ids = [None if null else found for null, found in zip(missing, pieces.encode_all(marked))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("chunk"), pa.array(begin, pa.int32()), pa.array(end, pa.int32()),
                 _ids_column(ids)], names=["id", "chunk", "start", "end", "ids"])
    return run


def _cutter(longest: int):
    """A function for ``mapInArrow``: cut texts into chunks; each text gets a key, since ids may repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column("text").to_pylist()):
                row, starts = uuid.uuid4().hex, range(0, len(text), CHUNK_CHARS)
                for k in range(0, len(starts), 64):
                    own = starts[k:k + 64]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array([at] * len(own))), pa.array([row] * len(own)),
                         pa.array(range(k, k + len(own)), pa.int32()), pa.array([text[max(s - longest, 0):s] for s in own]),
                         pa.array([text[s:s + CHUNK_CHARS] for s in own]),
                         pa.array([text[s + CHUNK_CHARS:s + CHUNK_CHARS + longest] for s in own])],
                        names=["id", "row", "chunk", "behind", "text", "ahead"])
    return run


def _transfers(model):
    """A function for ``mapInArrow``: the matrix of every chunk."""
    def run(batches):
        pieces = model.value
        for batch in batches:
            found = [pieces.transfer(marks(behind), (SPACE if chunk == 0 else "") + marks(text), marks(ahead)) for
                     chunk, behind, text, ahead in zip(*(batch.column(c).to_pylist() for c in ("chunk", "behind", "text", "ahead")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("chunk"), pa.array([m.ravel() for m, _, _ in found], pa.list_(pa.float64())),
                 pa.array([a for _, a, _ in found], pa.list_(pa.int32())), pa.array([b for _, _, b in found], pa.list_(pa.int32()))],
                names=["row", "chunk", "matrix", "before", "after"])
    return run


def _matrices(group: pd.DataFrame) -> list[np.ndarray]:
    return [np.asarray(m, float).reshape(len(a), len(b)) for m, a, b in zip(group["matrix"], group["before"], group["after"])]


def _block_product(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("chunk")
    matrices = _matrices(group)
    while len(matrices) > 1:
        matrices = [combine(*matrices[k:k + 2]) if k + 1 < len(matrices) else matrices[k] for k in range(0, len(matrices), 2)]
    return pd.DataFrame({"row": group["row"].iloc[:1], "block": group["block"].iloc[:1], "matrix": [matrices[0].ravel()],
                         "before": [group["before"].iloc[0]], "after": [group["after"].iloc[-1]]})


def _block_states(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("block")
    states = boundary_states(_matrices(group), 0, 0)
    return pd.DataFrame({"row": group["row"], "block": group["block"], "into": states[:-1], "leave": states[1:]})


def _chunk_states(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("chunk")
    states = boundary_states(_matrices(group), int(group["into"].iloc[0]), int(group["leave"].iloc[0]))
    return pd.DataFrame({"row": group["row"], "chunk": group["chunk"], "taken": [a[k] for a, k in zip(group["before"], states)],
                         "over": [b[k] for b, k in zip(group["after"], states[1:])]})


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: rows of its id, ``chunk``, ``start``, ``end`` and ``ids``.

    Texts of up to :data:`CHUNK_CHARS` characters give one row, longer ones a
    row per chunk; ``start`` and ``end`` say which characters the ids stand
    for, and the chunks of a text adjoin.  Together the ids are what the model
    gives for the whole text with a space before it.  (Unigram scores are summed
    word by word here; over a long text the library's sums lose digits, so that
    it may choose otherwise between encodings of equal or nearly equal score.)  A ``▁`` in a text is
    written as its bytes, so that it does not come back as a space.  A null
    text has null ids, an empty one none.  Repeated rows are all encoded; other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = PieceModel.load(model_file)
    model = spark.sparkContext.broadcast(pieces)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    long_ = F.coalesce(F.length("text") > CHUNK_CHARS, F.lit(False))
    encoded = f"id {id_type}, chunk int, start int, end int, ids array<int>"
    whole = rows.where(~long_).select("id", F.lit(0).alias("chunk"), "text", F.lit("").alias("ahead"),
                                      F.lit(0).alias("taken"), F.lit(0).alias("over"))

    # The keys are random, so they are written before anything is shuffled by them: a task that runs again draws others.
    chunks = tx.stage(rows.where(long_).mapInArrow(
        _cutter(pieces.longest), f"id {id_type}, row string, chunk int, behind string, text string, ahead string"), "text-chunks")
    matrix = "matrix array<double>, before array<int>, after array<int>"
    matrices = tx.stage(chunks.select("row", "chunk", "behind", "text", "ahead").repartition("row", "chunk").mapInArrow(
        _transfers(model), f"row string, chunk int, {matrix}"), "chunk-matrices").withColumn(
        "block", F.floor(F.col("chunk") / BLOCK_CHUNKS).cast("int"))
    products = matrices.groupBy("row", "block").applyInPandas(_block_product, f"row string, block int, {matrix}")
    ends = products.groupBy("row").applyInPandas(_block_states, "row string, block int, into int, leave int")
    states = matrices.join(ends, ["row", "block"]).groupBy("row", "block").applyInPandas(
        _chunk_states, "row string, chunk int, taken int, over int")
    parts = chunks.join(states, ["row", "chunk"]).select("id", "chunk", "text", "ahead", "taken", "over")
    return (whole.mapInArrow(_encoder(model), encoded).unionByName(parts.mapInArrow(_encoder(model), encoded))
            .withColumnRenamed("id", id_col))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, what the ids of each row of :func:`encode_texts` stand for; null ids give null."""
    spark = encoded.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(PieceModel.load(model_file))

    def run(batches):
        pieces = model.value
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                texts = [ids.as_py() if ids.values is None else pieces.decode(ids.values.to_numpy())[int(start == 0):]
                         for ids, start in zip(batch.column("ids"), batch.column("start").to_pylist())]
                yield tx.appended(batch, {"text": pa.array(texts, pa.string())})

    kept, schema = tx.extended_schema(encoded, "text string")
    return kept.mapInArrow(run, schema)
