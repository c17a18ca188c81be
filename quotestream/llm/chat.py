"""Bring chat records of different layouts into turns, and turns into training text.

A record's layout is recognised by a fingerprint: the hash of the nested field
paths that it fills.  Each known layout is a declarative mapping from its paths
to turns; the fingerprint selects the mapping for every record, so a table may
mix layouts.

In the text each turn stands between control strings::

    ### user
    What is 2 + 2?
    </turn>

A control string inside a role or text gets a backslash in front (one more if it
already has some), which ``read_turns`` takes away again: any text survives.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

OPEN, CLOSE = "### ", "</turn>"
_CONTROL = r"(\\*)(### |</turn>)"
_TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """A record layout: paths it always fills, paths it may fill, and its turns as SQL."""

    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: str

    def fingerprints(self) -> list[str]:
        """Path sets of all records in this layout."""
        return [" ".join(sorted(self.required + more)) for k in range(len(self.optional) + 1)
                for more in combinations(self.optional, k)]


LAYOUTS = (
    Layout(("messages.content", "messages.role"), (),
           "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(("conversations.from", "conversations.value"), (),
           "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' "
           "WHEN 'gpt' THEN 'assistant' ELSE m.from END as role, m.value as text))"),
    Layout(("instruction", "output"), ("input", "system"),
           "array(struct('system' as role, system as text), struct('user' as role, "
           "concat_ws('\\n\\n', instruction, nullif(input, '')) as text), "
           "struct('assistant' as role, output as text))"),
    Layout(("prompt", "response"), ("system",),
           "array(struct('system' as role, system as text), struct('user' as role, prompt as text), "
           "struct('assistant' as role, response as text))"),
    Layout((), ("role", "text"), "array(struct(role, coalesce(text, '') as text))"),
)


def _paths(schema: StructType, above: str = "") -> list[tuple[str, str]]:
    """Nested field paths of a schema with the SQL that tells whether a record fills each."""
    out = []
    for field in schema:
        path, kind = above + field.name, field.dataType
        if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            out += [(f"{path}.{x.name}", f"exists(`{path}`, m -> m.`{x.name}` is not null)")
                    for x in kind.elementType]
        elif isinstance(kind, StructType):
            out += [(p, sql) for p, sql in _paths(kind, path + ".")]
        else:
            out.append((path, ".".join(f"`{p}`" for p in path.split(".")) + " is not null"))
    return out


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of each record, an array of (role, text); null for an unknown layout.

    Columns that no layout names (ids, labels, scores) do not count.  Turns
    without a text are left out, except in the one-turn-per-row layout, where a
    null text is an empty one.
    """
    used = {p for layout in layouts for p in layout.required + layout.optional}
    filled = [(p, sql) for p, sql in _paths(records.schema) if p in used]
    fingerprint = F.xxhash64(F.concat_ws(" ", *(F.expr(f"CASE WHEN {sql} THEN '{p}' END")
                                                 for p, sql in sorted(filled))))
    tops = {f.name for f in records.schema}
    present, out = {p for p, _ in filled}, F.lit(None).cast(_TURNS)
    for layout in reversed(layouts):
        if not set(layout.required) <= present or not present & set(layout.required + layout.optional):
            continue
        turns = layout.turns
        missing = {p for p in layout.optional if p not in tops}
        for name in missing:
            turns = turns.replace(f"{name} as text", "cast(null as string) as text").replace(
                f"nullif({name}, '')", "cast(null as string)")
        known = [F.xxhash64(F.lit(paths)) for paths in layout.fingerprints()]
        kept = F.filter(F.expr(turns).cast(_TURNS), lambda t: t["text"].isNotNull())
        out = F.when(fingerprint.isin(*known), kept).otherwise(out)
    return out


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1$2")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1$2")


def format_turns(turns: Column) -> Column:
    """Training text of an array of (role, text) turns.

    Line feeds and backslashes in a role are written as ``\\n`` and ``\\\\``; a null role is empty.
    """
    def one(turn: Column) -> Column:
        role = F.replace(F.replace(F.coalesce(turn["role"], F.lit("")), F.lit("\\"), F.lit("\\\\")),
                         F.lit("\n"), F.lit("\\n"))
        return F.concat(F.lit(OPEN), role, F.lit("\n"), _escape(turn["text"]), F.lit("\n" + CLOSE + "\n"))

    return F.array_join(F.transform(turns, one), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, with the span of each text in it.

    Returns an array of (role, text, start, length); start counts code points
    from 0 and length is that of the escaped text, so assistant spans are the loss mask.
    """
    pieces = F.filter(F.split(formatted, r"(?<=\n)</turn>\n"), lambda p: p != "")

    def one(piece: Column) -> Column:
        head = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(len(OPEN) + 1), head - len(OPEN) - 1)
        role = F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\\\0")), F.lit("\\n"), F.lit("\n")),
                         F.lit("\\\0"), F.lit("\\"))
        size = F.length(piece)
        return F.struct(role.alias("role"),
                        _unescape(F.substring(piece, head + 1, size - head - 1)).alias("text"),
                        head.cast("long").alias("start"), (size - head - 1).cast("long").alias("length"),
                        (size + len(CLOSE) + 1).cast("long").alias("size"))

    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<long>").alias("starts"))
    parsed = F.transform(pieces, one)
    starts = F.aggregate(parsed, start, lambda s, t: F.struct(
        (s["at"] + t["size"]).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")))
    return F.zip_with(parsed, starts["starts"], lambda t, at: F.struct(
        t["role"].alias("role"), t["text"].alias("text"), (at + t["start"]).alias("start"),
        t["length"].alias("length")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One training text per ``conv_id`` from a table with one turn (``role``, ``text``) per row.

    Turns stand in the order of ``turn``; rows equal in it are ordered by role
    and text, and nulls come first.  A conversation is one training example, so
    its turns meet in one task.  Returns ``conv_id`` and ``formatted``.
    """
    turns = rows.select("conv_id", "turn", canonical_turns(rows.select("role", "text")).alias("turns"))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63)).alias("turn"), "turns")))
    return turns.groupBy("conv_id").agg(ordered.alias("rows")).select(
        "conv_id", format_turns(F.flatten(F.transform("rows", lambda r: r["turns"]))).alias("formatted"))
