"""Chat formatting: bring conversations of many layouts into one training template.

A layout is recognised by the fingerprint of its field paths, and each
fingerprint selects a mapping from :data:`LAYOUTS` to canonical turns (role and
text).  All steps are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"

#: Field paths of known layouts and where their turns come from: either one
#: (role, field) per turn, or (list of messages, role field, text field).
LAYOUTS = {
    ("prompt", "response"): [("user", "prompt"), ("assistant", "response")],
    ("prompt", "completion"): [("user", "prompt"), ("assistant", "completion")],
    ("question", "answer"): [("user", "question"), ("assistant", "answer")],
    ("instruction", "output"): [("user", "instruction"), ("assistant", "output")],
    ("instruction", "input", "output"): [("user", "instruction"), ("user", "input"), ("assistant", "output")],
    ("system", "prompt", "response"): [("system", "system"), ("user", "prompt"), ("assistant", "response")],
    ("messages[].role", "messages[].content"): ("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): ("conversations", "from", "value"),
}
#: Names that other layouts use for the same role.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(name: str, kind) -> list[str]:
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        return [f"{name}[].{f.name}" for f in kind.elementType.fields]
    return [name]


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def fingerprint(records: DataFrame) -> Column:
    """Hash of the field paths that a row fills; a field that is null counts as absent."""
    known = {path.split("[]")[0] for layout in LAYOUTS for path in layout}
    filled = [F.when(F.col(f.name).isNotNull(), F.array(*map(F.lit, _paths(f.name, f.dataType)))).otherwise(
        F.array().cast("array<string>")) for f in records.schema.fields if f.name in known]
    return _fingerprint(F.concat(*filled) if filled else F.array().cast("array<string>"))


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    for name, usual in ROLES.items():
        role = F.when(role == name, usual).otherwise(role)
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _message_turns(messages: str, role: str, text: str) -> Column:
    return F.transform(messages, lambda m: _turn(m[role], m[text]))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``turns``, an array of (role, text), to every row; null where the layout is unknown.

    Only the fields that occur in :data:`LAYOUTS` count for the layout, so ids
    and other columns may stand beside them.
    """
    records = records.drop("turns", "_layout")
    kinds = {f.name: f.dataType for f in records.schema.fields}
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for fields, mapping in LAYOUTS.items():
        if not set(fields) <= {p for name, kind in kinds.items() for p in _paths(name, kind)}:
            continue
        if isinstance(mapping, tuple):
            found = _message_turns(*mapping)
        else:
            found = F.array(*(_turn(F.lit(role), F.col(field)) for role, field in mapping))
        turns = F.when(F.col("_layout") == _fingerprint(F.array(*map(F.lit, fields))), found).otherwise(turns)
    return records.withColumn("_layout", fingerprint(records)).withColumn("turns", turns).drop("_layout")


def gather_messages(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """One row per conversation from a table of one row per turn: its id and ``messages``.

    Turns stand in order of their number, then role, then text; repeated rows stay repeated.
    """
    message = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                       F.coalesce(text_col, F.lit("")).alias("content"))
    return rows.groupBy(id_col).agg(F.sort_array(F.collect_list(message)).alias("_all")).select(
        id_col, F.transform("_all", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def escape(text: Column) -> Column:
    """Keep ``<|`` out of ``text`` so that it cannot look like a mark of the template; :func:`unescape` undoes it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_chats(records: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Add ``turns``, ``segments`` and ``formatted`` to every conversation.

    ``formatted`` is ``<|turn|>role<|says|>text<|end|>`` and a line end for each
    turn.  ``segments`` cuts the same string into pieces and marks those that a
    model learns from (``loss``): the texts of ``learn_role``.  A null text
    counts as empty; a conversation without turns gives an empty string, one
    of an unknown layout gives nulls.
    """
    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS)), F.lit(False)),
                       piece(escape(turn["text"]), turn["role"] == learn_role), piece(F.lit(END), F.lit(False)))

    found = canonical_turns(records.drop("segments", "formatted"))
    cut = found.withColumn("segments", F.flatten(F.transform("turns", pieces)))
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def turn(part: Column) -> Column:
        body = F.split(F.substr(part, F.lit(len(TURN) + 1)), r"<\|says\|>", 2)
        return F.struct(unescape(F.get(body, F.lit(0))).alias("role"), unescape(F.get(body, F.lit(1))).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>\n"), lambda part: part != ""), turn)


def read_loss_text(segments: Column) -> Column:
    """The text that the loss mask covers, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format a table of turns and read back, per conversation, what its template and loss mask hold."""
    chats = format_chats(gather_messages(rows)).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("segments")).alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        "formatted_chars")
