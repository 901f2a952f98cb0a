"""Chat records of any known layout as marked text for training.

Chat data comes in many layouts: lists of messages, pairs of a prompt and an answer,
instructions with an input.  The paths of the fields that a record has are hashed to
its fingerprint, and the fingerprint selects the layout that says where the turns are.
A new source needs one more entry in ``LAYOUTS`` and no code.

The text marks where each turn begins and ends.  Marks inside a message get a backslash,
so that no message can pretend to be another turn, and reading takes it off again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studylens.functions.documents import as_text, at

BEGIN, END = "<turn>", "</turn>"
MARK = "</?turn>"
LEARNED_ROLE = "assistant"
SEED = 42  # Spark's own seed of xxhash64


@dataclass(frozen=True)
class Turn:
    """A turn whose text is in ``fields``; its role is fixed or in a field of its own."""

    fields: tuple[str, ...]
    role: str = ""
    role_field: str = ""


@dataclass(frozen=True)
class Layout:
    """Where a record has its turns: once in the record, or in every item of the list ``each``."""

    name: str
    turns: tuple[Turn, ...]
    each: str = ""
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        found = {f for t in self.turns for f in (*t.fields, t.role_field) if f}
        return {f"{self.each}[].{f}" for f in found} if self.each else found


def _pair(asked: str, answered: str) -> Layout:
    return Layout(f"{asked} and {answered}", (Turn((asked,), "user"), Turn((answered,), "assistant")))


LAYOUTS = (
    Layout("messages", (Turn(("content",), role_field="role"),), each="messages"),
    Layout("speakers", (Turn(("value",), role_field="from"),), each="conversations",
           roles={"human": "user", "gpt": "assistant"}),
    Layout("exchanges", (Turn(("user",), "user"), Turn(("assistant",), "assistant")), each="exchanges"),
    Layout("single turn", (Turn(("text",), role_field="role"),)),
    Layout("instruction", (Turn(("system",), "system"), Turn(("instruction", "input"), "user"), Turn(("output",), "assistant")),
           optional=("system", "input")),
    _pair("prompt", "completion"), _pair("prompt", "response"), _pair("question", "answer"),
)


def _variants(layouts: tuple[Layout, ...]) -> Iterator[tuple[Layout, frozenset[str]]]:
    """Each layout with the paths that its records have, for every choice of optional fields."""
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for left_out in combinations(layout.optional, n):
                yield layout, frozenset(layout.paths() - set(left_out))


def fingerprint_of(paths: frozenset[str]) -> int:
    """The hash of field paths, as :func:`fingerprint` gives it for records with these fields."""
    value = xxh64_intdigest("\n".join(sorted(paths)), SEED)
    return value - (1 << 64) if value >> 63 else value


def _has(record: Column, path: str) -> Column:
    each, _, name = path.rpartition("[].")
    if not each:
        return at(record, f"$.{name}").isNotNull()
    items = F.try_variant_get(record, f"$.{each}", "array<variant>")
    return F.coalesce(F.exists(items, lambda item: at(item, f"$.{name}").isNotNull()), F.lit(False))


def fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The hash of the paths that a record (VARIANT) has, of all that any layout names."""
    known = sorted(set().union(*(layout.paths() for layout in layouts)))
    return F.xxhash64(F.concat_ws("\n", *[F.when(_has(record, path), F.lit(path)) for path in known]))


def _turns(record: Column, layout: Layout, paths: frozenset[str]) -> Column:
    """array<struct<role, text>> of a record that has these paths."""
    def made(item: Column) -> list[Column]:
        out = []
        for turn in layout.turns:
            fields = [f for f in turn.fields if (f"{layout.each}[].{f}" if layout.each else f) in paths]
            role = F.coalesce(as_text(at(item, f"$.{turn.role_field}")), F.lit("")) if turn.role_field else F.lit(turn.role)
            for name, meaning in layout.roles.items():
                role = F.when(role == name, F.lit(meaning)).otherwise(role)
            parts = [F.coalesce(as_text(at(item, f"$.{f}")), F.lit("")) for f in fields]
            text = parts[0] if len(parts) == 1 else F.array_join(F.filter(F.array(*parts), lambda p: p != ""), "\n\n")
            if fields:
                out.append(F.struct(role.alias("role"), text.alias("text")))
        return out

    if not layout.each:
        return F.array(*made(record))
    items = F.try_variant_get(record, f"$.{layout.each}", "array<variant>")
    return F.flatten(F.transform(items, lambda item: F.array(*made(item))))


def canonical_turns(records: DataFrame, key: str, record: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``key``, fingerprint, layout and turns (role, text) of each record, a VARIANT column.

    A missing or null text is empty, and other JSON values are written as JSON.  A null
    record, or one whose fields fit no layout, has null in layout and turns, so that its
    fingerprint shows which layout is missing.  Repeated rows stay, and other columns play
    no part.
    """
    rows = records.select(key, F.col(record).alias("record")).withColumn("fingerprint", fingerprint(F.col("record"), layouts))
    names, turns = [], []
    for layout, paths in _variants(layouts):
        fits = F.col("fingerprint") == fingerprint_of(paths)
        names.append(F.when(fits, F.lit(layout.name)))
        turns.append(F.when(fits, _turns(F.col("record"), layout, paths)))
    return rows.select(key, "fingerprint", F.coalesce(*names).alias("layout"), F.coalesce(*turns).alias("turns"))


def format_chats(chats: DataFrame, key: str, turns: str = "turns") -> DataFrame:
    """``key``, formatted (the marked text) and loss (which characters to learn).

    ``loss`` holds start (from 0) and length, in characters of ``formatted``, of what each
    assistant turn says.  Without turns the text is empty, and with null turns both are null.
    """
    blocks = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(BEGIN), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        F.regexp_replace(t["text"], f"({MARK})", r"\\$1").alias("body"), (t["role"] == LEARNED_ROLE).alias("learned")))
    tail = f"\n{END}\n"

    def step(so_far: Column, block: Column) -> Column:
        start, size = so_far["at"] + F.length(block["head"]), F.length(block["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(tail)).alias("at"),
                        F.when(block["learned"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return chats.select(key, blocks.alias("blocks")).select(
        key, F.array_join(F.transform("blocks", lambda b: F.concat(b["head"], b["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("blocks", nothing, step)["spans"].alias("loss"))


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({MARK})", "$1")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a marked text, as they were before they were formatted."""
    blocks = F.filter(F.split(formatted, f"\n{END}\n"), lambda block: block != "")
    return F.transform(blocks, lambda block: F.struct(
        F.url_decode(F.substring_index(F.substr(block, F.lit(len(BEGIN) + 1)), "\n", 1)).alias("role"),
        _plain(F.substr(block, F.instr(block, "\n") + 1)).alias("text")))


def read_learned(formatted: Column, loss: Column) -> Column:
    """What the loss mask covers, without the backslashes that formatting added."""
    return F.array_join(F.transform(loss, lambda span: _plain(F.substr(formatted, span["start"] + 1, span["length"]))), "")


def records_of_rows(rows: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One record of the layout "messages" for each ``key``, from a table with a row for each turn.

    Turns of equal or missing place are ordered by role and text.  A record, as every row,
    is held in memory whole.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col(order), F.col("role"), F.col("text").alias("content"))))
    return rows.groupBy(key).agg(turns.alias("turns")).select(
        key, F.to_variant_object(F.struct(F.col("turns").alias("messages"))).alias("record"))
