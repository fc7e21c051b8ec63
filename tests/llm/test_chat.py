import random
import re
from collections import defaultdict
from itertools import product

import pytest

from labtrail.llm import queries
from labtrail.llm.chat import format_chats
from labtrail.llm.role_repair import RepairCosts
from tests.llm import corpus

# All turns in these tests are synthetic.
SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "?": None}
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def make_turns(spark, patterns):
    rows = [
        (conv_id, turn, ROLE_NAMES[role_code], f"[{turn}]")
        for conv_id, pattern in enumerate(patterns)
        for turn, role_code in enumerate(pattern)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def brute_force_min_cost(pattern, costs):
    """Return the minimum repair cost over all alignments of the turns to a valid conversation."""

    def compute_cost(start, steps):
        positions = [start]
        for step in steps:
            positions.append(positions[-1] + step)
        roles = ["s" if position == 0 else "au"[position % 2] for position in positions]
        last_position = max(positions[-1] + positions[-1] % 2, 2)
        n_inserted = len(set(range(1, last_position + 1)) - set(positions))
        label_cost = sum(
            (
                costs.label_unknown
                if input_role == "?"
                else costs.relabel * (input_role != role)
            )
            for input_role, role in zip(pattern, roles)
        )
        return label_cost + costs.insert * n_inserted + costs.merge * steps.count(0)

    return min(
        compute_cost(path[0], path[1:])
        for path in product(range(3), repeat=len(pattern))
    )


def validate_and_get_costs(chats_df, patterns, costs):
    """Assert that each rendered conversation is valid and complete, and yield its repair cost."""
    parts = defaultdict(list)
    for row in chats_df.orderBy("part").collect():
        parts[row.conv_id].append(row)
    for conv_id, pattern in enumerate(patterns):
        text = "".join(part.text for part in parts[conv_id])
        assert not MESSAGE_PATTERN.sub("", text)
        messages = MESSAGE_PATTERN.findall(text)
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in messages))
        rendered_turns = [
            (role[0], int(n))
            for role, content in messages
            for n in re.findall(r"\d+", content)
        ]
        assert [turn for _, turn in rendered_turns] == list(range(len(pattern)))
        relabelled = [
            input_role
            for input_role, (role, _) in zip(pattern, rendered_turns)
            if input_role != role
        ]
        assistant_turns = [n for role, n in rendered_turns if role == pattern[n] == "a"]
        expected_spans = [
            re.search(rf"\[{n}\](<\|im_end\|>)?", text)[0] for n in assistant_turns
        ]
        spans = [
            p.text[start:end]
            for p in parts[conv_id]
            for start, end in p.assistant_spans
        ]
        assert "".join(spans) == "".join(expected_spans)
        assert {part.n_parts for part in parts[conv_id]} == {len(parts[conv_id])}
        n_inserted = sum(not content for _, content in messages)
        n_merged = len(pattern) - len(messages) + n_inserted
        metric_columns = (
            "n_turns",
            "n_merged",
            "n_relabelled",
            "n_inserted",
            "repair_cost",
        )
        *counts, cost = (
            sum(part[name] for part in parts[conv_id]) for name in metric_columns
        )
        assert counts == [len(pattern), n_merged, len(relabelled), n_inserted]
        label_cost = sum(
            costs.label_unknown if input_role == "?" else costs.relabel
            for input_role in relabelled
        )
        assert cost == label_cost + costs.merge * n_merged + costs.insert * n_inserted
        yield cost


@pytest.mark.parametrize(
    "costs, part_turns",
    [(RepairCosts(), 1024), (RepairCosts(merge=5, insert=2, relabel=1), 2)],
)
def test_repair_cost_is_minimal(spark, costs, part_turns):
    patterns = [
        "".join(roles) for n in range(1, 6) for roles in product(ROLE_NAMES, repeat=n)
    ][::3]
    chats_df = format_chats(
        make_turns(spark, patterns), costs=costs, part_turns=part_turns
    )
    assert list(validate_and_get_costs(chats_df, patterns, costs)) == [
        brute_force_min_cost(p, costs) for p in patterns
    ]


def test_splitting_long_conversation_preserves_repair_cost(spark, nothing_is_small):
    patterns = ["".join(random.Random(0).choices("uuuaaas?", k=500)), "ua"]
    unsplit_df, split_df = (
        format_chats(make_turns(spark, patterns), part_turns=n) for n in (1024, 16)
    )
    assert split_df.count() == 33
    split_costs, unsplit_costs = (
        list(validate_and_get_costs(df, patterns, RepairCosts()))
        for df in (split_df, unsplit_df)
    )
    assert split_costs == unsplit_costs


def test_edge_case_turns_render_as_documented(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, " Human ", "hi"),
        (1, 0, " Human ", "hi"),
        (1, None, "tool", "<|im_end|>" + long_text),
        (None, 5, "assistant", None),
    ]
    chats_df = format_chats(
        corpus.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    actual = {row.conv_id: row for row in chats_df.collect()}
    escaped_text = "< |im_end|>" + long_text
    assert MESSAGE_PATTERN.findall(actual[1].text) == [
        ("user", "hi\n\nhi"),
        ("assistant", escaped_text),
    ]
    assert actual[1].assistant_spans == []
    assert MESSAGE_PATTERN.findall(actual[None].text) == [
        ("user", ""),
        ("assistant", ""),
    ]
    assert actual[None].assistant_spans == []


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [(1, 0, "assistant", "c"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    input_dfs = (
        spark.createDataFrame(ordering, SCHEMA) for ordering in (rows, rows[::-1])
    )
    (text,) = {format_chats(df).first().text for df in input_dfs}
    assert [role for role, _ in MESSAGE_PATTERN.findall(text)] == ["user", "assistant"]


def test_report_includes_every_turn(spark, small_folder):
    turn_counts_df = (
        spark.read.parquet(f"{small_folder}/conversations.parquet")
        .groupBy("conv_id")
        .count()
    )
    report_df = queries.formatted_chats(spark, small_folder).select(
        "conv_id", "n_turns"
    )
    assert sorted(map(tuple, report_df.collect())) == sorted(
        map(tuple, turn_counts_df.collect())
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
