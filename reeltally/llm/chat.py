"""Render conversations as training text that is verified to parse back into the same turns.

    conversation = turn*
    turn         = opening body closing | "[ROLE]" body "[/ROLE]" body "[/TURN]"

The second form is the fallback for roles without dedicated delimiters. Delimiters inside a body are escaped, so a
tokenizer never sees one there. The escape is a backslash after ``<`` or ``[``, which the parser removes: ``<\\/s>`` in
a body represents ``</s>``.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.batches import add_computed_columns, chunked, map_rows
from reeltally.llm.lookups import broadcast_if_small
from reeltally.llm.spans import SPANS_TYPE
from reeltally.operators.joins import null_safe_join
from reeltally.sources.workspace import materialize

TRAINED_ROLE = "assistant"

# Opening and closing delimiters per role. The fallback delimiters wrap the name and text of any other role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
FALLBACK_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

_LAST_SECTION = 2**63 - 1
_ROLE_BY_DELIMITERS = {delimiters: role for role, delimiters in ROLE_DELIMITERS.items()}
_DELIMITER_PATTERN = re.compile(
    "|".join(
        re.escape(delimiter)
        for delimiters in (*ROLE_DELIMITERS.values(), FALLBACK_DELIMITERS)
        for delimiter in delimiters
    )
)
_ESCAPE_PATTERN = re.compile(r"([<\[])\\")
_NEEDS_ESCAPE_PATTERN = re.compile(rf"(?=({_DELIMITER_PATTERN.pattern}|[<\[]\\)).")


class Turn(NamedTuple):
    """A parsed turn with the offsets of its body in the rendered text."""

    role: str
    text: str
    start: int
    end: int


def parse_turns(rendered: str) -> list[Turn]:
    """Parse rendered text into turns in one left-to-right pass. Raises ``ValueError`` if it violates the grammar."""
    turns, pending, position = [], [], 0
    for delimiter_match in _DELIMITER_PATTERN.finditer(rendered):
        pending.append(delimiter_match)
        delimiters = tuple(match[0] for match in pending)
        if pending[0].start() != position or len(delimiters) > len(FALLBACK_DELIMITERS):
            break
        if delimiters in _ROLE_BY_DELIMITERS or delimiters == FALLBACK_DELIMITERS:
            role = _ROLE_BY_DELIMITERS.get(delimiters) or unescape(
                rendered[pending[0].end() : pending[1].start()]
            )
            start = pending[-2].end()
            end = delimiter_match.start()
            turns.append(Turn(role, unescape(rendered[start:end]), start, end))
            pending, position = [], delimiter_match.end()
    if position != len(rendered):
        raise ValueError(f"no turn starts at character {position}")
    return turns


def unescape(body: str) -> str:
    """Remove the escape backslashes from a turn body."""
    return _ESCAPE_PATTERN.sub(r"\1", body)


def render_turn(role: str, text: str) -> tuple[str, int]:
    """Return the rendered turn and the number of escapes inserted.

    The turn is first rendered unescaped and parsed back. Until the round trip succeeds, each iteration escapes one
    more of the reserved sequences found in the role or text.
    """
    escaped: set[str] = set()
    unescaped = rendered = _render(role, text)
    while not _is_round_trip_safe(rendered, role, text):
        conflicts = (
            match[1]
            for content in (role, text)
            for match in _NEEDS_ESCAPE_PATTERN.finditer(content)
        )
        escaped.add(next(conflict for conflict in conflicts if conflict not in escaped))
        escape = partial(
            _NEEDS_ESCAPE_PATTERN.sub,
            lambda match: match[0] + "\\" * (match[1] in escaped),
        )
        rendered = _render(escape(role), escape(text))
    return rendered, len(rendered) - len(unescaped)


def format_conversations(
    turns_df: DataFrame, part_chars: int = 1 << 20, section_turns: int = 10_000
) -> DataFrame:
    """Render the ``conv_id, turn, role, text`` rows of each conversation, ordered by ``turn``.

    Returns ``conv_id``, ``section``, ``part``, ``formatted``, ``loss_spans`` (code point offsets of the assistant
    text), ``n_escapes`` and ``is_split``. Each conversation produces one row unless it exceeds ``part_chars``, in which
    case it is split into parts at turn boundaries. Conversations with more than ``section_turns`` rows are also split
    across tasks, in sections of that many turn numbers. Concatenate by section and part to recover the full text.

    A null role or text is treated as empty. Null turns sort last, ties share a section and are ordered by role and
    rendered text, and duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    if section_turns < 1:
        raise ValueError("section_turns must be positive")
    turns_df = turns_df.select("conv_id", "turn", "role", "text")
    skewed_keys_df = (
        turns_df.groupBy("conv_id").count().filter(F.col("count") > section_turns)
    )
    skewed_keys_df = broadcast_if_small(materialize(skewed_keys_df.select("conv_id")))
    section = F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(_LAST_SECTION))
    unsplit_df = _format_sections(
        null_safe_join(turns_df, skewed_keys_df, ["conv_id"], "anti"),
        F.lit(0),
        part_chars,
    )
    split_df = _format_sections(
        null_safe_join(turns_df, skewed_keys_df, ["conv_id"], "semi"),
        section,
        part_chars,
    )
    return unsplit_df.withColumn("is_split", F.lit(False)).union(
        split_df.withColumn("is_split", F.lit(True))
    )


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and summarise the training content of each with counts and checksums.

    ``turns_sha256`` hashes each parsed role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. Hashing is sequential, so a split conversation streams through a
    single task. All parts of an unsplit conversation must already share a partition, as they do in the output of
    ``format_conversations``.
    """
    colocated_df = formatted_df.filter("NOT is_split").union(
        formatted_df.filter("is_split").repartition("conv_id")
    )
    sort_keys = ["conv_id", "section", "part"]
    parts_df = colocated_df.select(
        *sort_keys, "formatted", "loss_spans"
    ).sortWithinPartitions(*sort_keys)
    metrics_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_rows(
        parts_df, _audit_partition, f"{_id_column_ddl(formatted_df)}, {metrics_ddl}"
    )


def _format_sections(
    turns_df: DataFrame, section: Column, part_chars: int
) -> DataFrame:
    """Render and validate turns map-side, then shuffle by conversation and section to assemble the parts."""
    input_cols = [
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in ("text", "role")
    ]
    rendered_df = add_computed_columns(
        turns_df, input_cols, _render_turns, "rendered string, n_escapes long"
    )
    sorted_df = (
        rendered_df.select(
            "conv_id", section.alias("section"), "rendered", "n_escapes", "turn", "role"
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "rendered"
        )
        .drop("turn", "role")
    )
    ddl = f"section long, part long, formatted string, loss_spans {SPANS_TYPE}, n_escapes long"
    return map_rows(
        sorted_df,
        partial(_assemble_parts, part_chars=part_chars),
        f"{_id_column_ddl(turns_df)}, {ddl}",
    )


def _id_column_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _render(role: str, body: str) -> str:
    if role in ROLE_DELIMITERS:
        return body.join(ROLE_DELIMITERS[role])
    opening, middle, closing = FALLBACK_DELIMITERS
    return f"{opening}{role}{middle}{body}{closing}"


def _is_round_trip_safe(rendered: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse_turns(rendered)] == [(role, text)]
    except ValueError:
        return False


def _render_turns(texts: list[str], roles: list[str]) -> Iterator[tuple[str, int]]:
    return map(render_turn, roles, texts)


def _assemble_parts(rows: Iterable[tuple], part_chars: int) -> Iterator[tuple]:
    for (conv_id, section), turns in groupby(rows, itemgetter(0, 1)):
        for part, chunk in enumerate(
            chunked(turns, lambda row: len(row[2]), part_chars)
        ):
            formatted = "".join(map(itemgetter(2), chunk))
            loss_spans = [
                (turn.start, turn.end)
                for turn in parse_turns(formatted)
                if turn.role == TRAINED_ROLE
            ]
            yield conv_id, section, part, formatted, loss_spans, sum(
                map(itemgetter(3), chunk)
            )


def _audit_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        indexed_parts = chain.from_iterable(
            enumerate(section) for _, section in groupby(parts, itemgetter(1))
        )
        for expected, (*_, part, formatted, loss_spans) in indexed_parts:
            if part != expected:
                raise ValueError(
                    f"part {expected} of conversation {conv_id} is missing; partition by conv_id first"
                )
            for turn in parse_turns(formatted):
                turns_digest.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
            )
            loss_digest.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(formatted)
        yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars
