"""Chat formatting: repair each conversation's roles at minimum cost, then render it with a template.

Only short conversations are collected into a single row. A long one is split into parts, and each part is reduced
to a small matrix of minimum costs between automaton states. The minimum-cost path through those matrices fixes the
boundary states of the parts, which are then repaired and rendered in parallel. The repair is still globally optimal.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    create_map,
    floor,
    lit,
    lower,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    trim,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm import documents as docs
from tillbook.llm.arrays import matrix_to_list_array
from tillbook.llm.shuffles import broadcast_if_small
from tillbook.llm.turn_automaton import (
    FINAL,
    ROLES,
    START,
    STATES,
    UNKNOWN,
    Automaton,
    RepairCosts,
    min_plus_product,
    find_min_cost_path,
    single_state_costs,
)
from tillbook.sources.scratch import checkpoint_dataframe

TURNS_PER_PART = 1024

# Role aliases that are common in chat logs, mapped to their canonical names.
ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}

_PART_KEY = ["conversation", "place"]
_PART_KEY_SCHEMA = "conversation struct<conv_id: bigint>, place struct<band: bigint, turn: bigint, piece: bigint>"
_RENDERED_SCHEMA = (
    "conv_id bigint, part bigint, n_turns int, n_merged int, n_relabelled int, n_inserted int, cost double, "
    "roles array<string>, assistant_spans array<struct<start: int, end: int>>, text string"
)
_PARTS_PER_BATCH = 256

# A band is split as skewed when duplicate turn numbers push its row count above this multiple of its width.
_SKEW_FACTOR = 8


@dataclass(frozen=True)
class ChatTemplate:
    """Message template, ChatML by default. ``markers`` is a regex for the special tokens to escape in content."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"
    markers: str = r"<\|im_(?:start|end)\|>"

    def defused(self, content: str) -> str:
        return re.sub(
            self.markers, lambda marker: f"{marker[0][0]} {marker[0][1:]}", content
        )


def _get_long_conversation_bands(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return the bands of conversations with over ``part_turns`` rows. ``pieces`` is a skewed band's split count."""
    bands = turns.groupBy("conversation", "band").count()
    n_splits = ceil(col("count") / part_turns)
    is_long = F.sum("count").over(Window.partitionBy("conversation")) > part_turns
    flagged = bands.withColumns(
        {"is_long": is_long, "pieces": when(n_splits > _SKEW_FACTOR, n_splits)}
    )
    return checkpoint_dataframe(flagged.where("is_long").drop("count"))


def _assign_turns_to_parts(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Add the part key ``place`` to each turn. Conversations flagged ``is_long`` are split into bands of turn numbers.

    In a band skewed by duplicate turn numbers, each turn number is split further by ranges of the tie-breaker hash.
    """
    role_map = create_map(
        *(
            lit(name)
            for pair in [*ROLE_ALIASES.items(), *zip(ROLES, ROLES)]
            for name in pair
        )
    )
    role = coalesce(
        try_element_at(role_map, lower(trim(col("role").cast("string")))), lit(UNKNOWN)
    )
    turns = conversations.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        role.alias("role"),
        docs.text(),
    )
    role_rank = (
        array_position(
            lit(["system", "user", "assistant", "tool", UNKNOWN]), col("role")
        )
        - 1
    )
    tie_breaker = (role_rank + shiftrightunsigned(xxhash64("text"), 16) / 2.0**48) / (
        len(ROLES) + 1
    )
    turns = turns.withColumns(
        {"band": floor(col("turn") / part_turns), "tie": tie_breaker}
    )
    banded = turns.join(
        broadcast_if_small(_get_long_conversation_bands(turns, part_turns)),
        ["conversation", "band"],
        "left",
    )
    split_id = floor(col("tie") * col("pieces") * (len(ROLES) + 1))
    band = when(col("is_long"), col("band"))
    turn = when(split_id.isNotNull(), col("turn"))
    return banded.withColumn(
        "place", struct(band.alias("band"), turn.alias("turn"), split_id.alias("piece"))
    )


def _group_turns_by_part(turns: DataFrame, *fields: str) -> DataFrame:
    return turns.groupBy(*_PART_KEY).agg(
        sort_array(collect_set(struct("turn", "tie", *fields))).alias("turns")
    )


def _compute_part_costs(
    batches: Iterator[pa.RecordBatch], automaton: Automaton
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [
            min_plus_product(map(automaton.prices.get, roles.as_py()))
            for roles in batch["roles"]
        ]
        yield batch.select(_PART_KEY).append_column(
            "prices", matrix_to_list_array(np.reshape(costs, (-1, len(STATES) ** 2)))
        )


def _resolve_boundary_states(parts: pa.Table, automaton: Automaton) -> pa.Table:
    """Return the entry and exit state of each part of one conversation. The last part's exit state is null."""
    parts = parts.sort_by("part")
    costs = (
        parts["prices"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATES), len(STATES))
    )
    states, _ = find_min_cost_path(costs, STATES.index(START), automaton.closing_costs)
    entries = pa.array(states[:-1], pa.int32())
    exits = pa.array([*states[1:-1], None], pa.int32())
    return (
        parts.select([*_PART_KEY, "part"])
        .append_column("entry", entries)
        .append_column("exit", exits)
    )


def _compute_boundary_states(turns: DataFrame, automaton: Automaton) -> DataFrame:
    """Compute part boundary states for long conversations only. This shuffles their roles but not their text."""
    window = Window.partitionBy("conversation")
    part_roles = _group_turns_by_part(turns.where("is_long"), "role").select(
        *_PART_KEY, col("turns.role").alias("roles")
    )
    part_costs = part_roles.mapInArrow(
        partial(_compute_part_costs, automaton=automaton),
        f"{_PART_KEY_SCHEMA}, prices array<double>",
    )
    numbered = part_costs.withColumn(
        "part", row_number().over(window.orderBy("place")).cast("bigint") - 1
    )
    schema = f"{_PART_KEY_SCHEMA}, part bigint, entry int, exit int"
    return numbered.groupBy("conversation").applyInArrow(
        lambda parts: _resolve_boundary_states(parts, automaton), schema
    )


class _Transcript:
    """Builds the rendered text of one part. A message is closed only when the next opens or the conversation ends."""

    def __init__(self, template: ChatTemplate, is_open: bool):
        self._template = template
        self._is_open = is_open
        self._length = 0
        self.pieces = []
        self.roles = []
        self.assistant_spans = []

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self._length += len(text)

    def close(self) -> None:
        self._write(self._template.closing if self._is_open else "")

    def open(self, *roles: str) -> None:
        for role in roles:
            self.close()
            self._write(self._template.opening.replace("{role}", role))
            self.roles.append(role)
            self._is_open = True

    def say(self, role: str, content: str, merged: bool) -> None:
        self._write(self._template.merge_separator if merged else "")
        start = self._length
        self._write(self._template.defused(content))
        if role == FINAL and content:
            self.assistant_spans.append((start, self._length))


def _repair_part(part: dict, automaton: Automaton, template: ChatTemplate) -> dict:
    turns = part["turns"]
    entry_state = part["entry"] or STATES.index(START)
    is_last = part["exit"] is None
    exit_costs = (
        automaton.closing_costs if is_last else single_state_costs(part["exit"])
    )
    path, cost = find_min_cost_path(
        [automaton.prices[turn["role"]] for turn in turns], entry_state, exit_costs
    )
    states = [STATES[state] for state in path]
    transitions = [automaton.moves[pair] for pair in zip(states, states[1:])]
    closing_roles = automaton.closings[states[-1]] if is_last else ()

    transcript = _Transcript(template, is_open=states[0] != START)
    for turn, role, transition in zip(turns, states[1:], transitions):
        if not transition.merged:
            transcript.open(*transition.inserted, role)
        transcript.say(role, turn["text"], transition.merged)
    if is_last:
        transcript.open(*closing_roles)
        transcript.close()
    return {
        "conv_id": part["conversation"]["conv_id"],
        "part": part["part"] or 0,
        "n_turns": len(turns),
        "n_merged": sum(transition.merged for transition in transitions),
        "n_relabelled": sum(
            turn["role"] != role for turn, role in zip(turns, states[1:])
        ),
        "n_inserted": sum(len(transition.inserted) for transition in transitions)
        + len(closing_roles),
        "cost": cost,
        "roles": transcript.roles,
        "assistant_spans": transcript.assistant_spans,
        "text": "".join(transcript.pieces),
    }


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render rows of ``conv_id``, ``turn``, ``role`` and ``text``. No turn's text is ever dropped.

    A valid conversation starts with an optional system message, then a user message. The assistant replies to the
    user or a tool and sends the final message. The result has one row per ``conv_id`` and zero-based ``part``. Only
    conversations with over ``part_turns`` rows have multiple parts; concatenate their ``text`` in order to get the
    full transcript. Each row also has the ``roles`` of the messages it opens, the ``assistant_spans`` to train on
    (as code point offsets), the count of each edit type, and the total edit ``cost``.

    Duplicate rows count once. Turns with the same number are ordered by role and then by text hash, and null turn
    numbers sort last. A null or unknown role is assigned the lowest-cost role, null text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. Special tokens in the text are escaped by inserting a space.
    """
    automaton = Automaton(costs)
    turns = _assign_turns_to_parts(conversations, part_turns)
    parts = _group_turns_by_part(turns, "role", "text").join(
        _compute_boundary_states(turns, automaton), _PART_KEY, "left"
    )
    schema = to_arrow_schema(StructType.fromDDL(_RENDERED_SCHEMA))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _PARTS_PER_BATCH):
                rows = batch.slice(offset, _PARTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_repair_part(part, automaton, template) for part in rows], schema
                )

    return parts.mapInArrow(render_batches, _RENDERED_SCHEMA)
