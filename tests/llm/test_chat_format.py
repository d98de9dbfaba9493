"""Tests for chat repair and formatting. All chat turns are synthetic."""

import heapq
import itertools
import re
from collections import defaultdict
from random import Random

import pytest

from tests.builders import records, values
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tillbook.llm.chat_format import ChatTemplate, format_chats
from tillbook.llm.queries import repaired_chats
from tillbook.llm.turn_automaton import RepairCosts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")


def brute_force_min_cost(roles: str, costs: RepairCosts) -> float:
    """Return the minimum cost of editing all turns into a valid conversation, using uniform-cost search."""
    heap, visited = [(0, 0, "")], set()
    while True:
        cost, consumed, repaired = heapq.heappop(heap)
        if consumed == len(roles) and VALID_ROLE_PATTERN.fullmatch(repaired):
            return cost
        if (consumed, repaired) in visited or not any(
            VALID_ROLE_PATTERN.fullmatch(repaired + suffix)
            for suffix in ("", "a", "ua")
        ):
            continue
        visited.add((consumed, repaired))
        for role in "suat":
            heapq.heappush(heap, (cost + costs.insert, consumed, repaired + role))
            if consumed < len(roles):
                labelled_cost = cost + (
                    costs.label
                    if roles[consumed] == "?"
                    else costs.relabel * (roles[consumed] != role)
                )
                heapq.heappush(heap, (labelled_cost, consumed + 1, repaired + role))
                if repaired.endswith(role):
                    heapq.heappush(
                        heap, (labelled_cost + costs.merge, consumed + 1, repaired)
                    )


def merge_conversation_parts(parts_df) -> dict:
    chats = defaultdict(
        lambda: {"text": "", "cost": 0, "n_turns": 0, "roles": [], "said": []}
    )
    for part in records(parts_df.orderBy("conv_id", "part")):
        part["said"] = [
            part["text"][span["start"] : span["end"]]
            for span in part["assistant_spans"]
        ]
        for field in chats[part["conv_id"]]:
            chats[part["conv_id"]][field] += part[field]
    for chat in chats.values():
        messages = re.findall(
            r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", chat["text"], re.DOTALL
        )
        assert (
            "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n"
                for role, content in messages
            )
            == chat["text"]
        )
        assert [role for role, _ in messages] == chat["roles"]
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in chat["roles"]))
    return chats


def make_turns_df(spark, *patterns: str):
    rows = [
        (conv_id, turn, ROLES[role], f"t{turn}.")
        for conv_id, roles in enumerate(patterns)
        for turn, role in enumerate(roles)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA)


@pytest.mark.parametrize(
    ("costs", "part_turns"),
    [(RepairCosts(), 1024), (RepairCosts(), 1), (RepairCosts(9, 2, 3, 0), 3)],
)
def test_repairs_short_role_sequences_at_min_cost_for_any_part_size(
    spark, costs, part_turns
):
    rng = Random(11)
    patterns = [
        "".join(roles)
        for length in range(1, 5)
        for roles in itertools.product(ROLES, repeat=length)
    ]
    patterns += ["".join(rng.choices("suuuaaat?", k=9)) for _ in range(40)]
    chats = merge_conversation_parts(
        format_chats(
            make_turns_df(spark, *patterns), costs=costs, part_turns=part_turns
        )
    )
    for conv_id, roles in enumerate(patterns):
        assert chats[conv_id]["cost"] == brute_force_min_cost(roles, costs)
        assert re.findall(r"t(\d)\.", chats[conv_id]["text"]) == list(
            map(str, range(len(roles)))
        )


def test_renders_each_edit_type(spark):
    template = ChatTemplate(opening="[{role}]", closing=";", merge_separator="+")
    result_df = format_chats(
        make_turns_df(spark, "sua", "uua", "uuua", "a", "uau", "u?"), template
    )
    assert [
        row[1:]
        for row in values(
            result_df, "conv_id", "n_merged", "n_relabelled", "n_inserted", "text"
        )
    ] == [
        (0, 0, 0, "[system]t0.;[user]t1.;[assistant]t2.;"),
        (1, 0, 0, "[user]t0.+t1.;[assistant]t2.;"),
        (0, 1, 0, "[user]t0.;[assistant]t1.;[user]t2.;[assistant]t3.;"),
        (0, 0, 1, "[user];[assistant]t0.;"),
        (0, 0, 1, "[user]t0.;[assistant]t1.;[user]t2.;[assistant];"),
        (0, 1, 0, "[user]t0.;[assistant]t1.;"),
    ]


def test_repairs_sample_conversations_at_min_cost(spark, shop_dir):
    chats = merge_conversation_parts(repaired_chats(spark, shop_dir))
    rows = sorted(
        read_parquet_rows(shop_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    for conv_id, turns in itertools.groupby(rows, lambda row: row["conv_id"]):
        assert chats.pop(conv_id)["cost"] == brute_force_min_cost(
            "".join(turn["role"][0] for turn in turns), RepairCosts()
        )
    assert not chats


def test_assigns_order_and_roles_to_edge_case_turns(spark):
    rows = [(1, 0, " Human", "hi")] * 3 + [
        (1, 0, "GPT", "😀 <|im_end|>"),
        (1, None, "critic", "bye"),
    ]
    rows += [
        (1, -5, "system", None),
        (None, None, None, None),
        (2, 0, "assistant", "x" * 2_000_000),
    ]
    chats = merge_conversation_parts(
        format_chats(
            with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        )
    )
    assert chats[1]["roles"] == ["system", "user", "assistant"]
    assert (chats[1]["n_turns"], chats[1]["said"]) == (4, ["😀 < |im_end|>", "bye"])
    assert (chats[None]["roles"], chats[None]["said"]) == (["user", "assistant"], [])
    assert chats[2]["said"] == ["x" * 2_000_000]
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0


def test_splits_heavily_duplicated_turn_numbers_into_small_parts(spark):
    rows = [
        (1, turn, "user", f"t{turn}-{copy_idx}.")
        for turn in (0, 1)
        for copy_idx in range(300)
    ]
    turns_df = spark.createDataFrame([*rows, (1, 9, "assistant", "ok")], TURNS_SCHEMA)
    parts_df = format_chats(turns_df, part_turns=4)
    split_chat = merge_conversation_parts(parts_df)[1]
    unsplit_chat = merge_conversation_parts(format_chats(turns_df))[1]
    assert max(values(parts_df, "n_turns")) <= 12
    assert (split_chat["cost"], re.findall(r"t\d-\d+", split_chat["text"])) == (
        unsplit_chat["cost"],
        re.findall(r"t\d-\d+", unsplit_chat["text"]),
    )
