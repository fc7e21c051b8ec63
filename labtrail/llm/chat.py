"""Apply minimum-cost role repair to conversations and render them with a chat template.

Conversations are split into parts with a bounded number of turns, so none has to fit in one task.
The parts' cost matrices are composed in a tree reduction, which gives each part its entry and exit
states on the minimum-cost repair path of the whole conversation.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    collect_list,
    expr,
    lit,
    lower,
    min_by,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from labtrail.llm import role_repair as repair
from labtrail.llm.documents import matched
from labtrail.llm.role_repair import ASSISTANT, START, SYSTEM, USER, RepairCosts
from labtrail.llm.workers import Columns, map_batches
from labtrail.operators.groups import Groups, lookup_join, apply_per_group
from labtrail.operators.scans import POSITION, Lag
from labtrail.storage.scratch import materialize, measure

# Accepted lowercase names for each role.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "model", "bot"),
}

_ROWS_PER_BATCH = 256
_RENDERED_SCHEMA = (
    "part long, text string, assistant_spans array<struct<start: long, end: long>>, n_turns long,"
    " n_merged long, n_relabelled long, n_inserted long, repair_cost double, n_parts long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The format used to render messages. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    # The control token prefix and its replacement in turn text, to prevent token injection.
    escape: tuple[str, str] = ("<|", "< |")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as conversations with valid role order.

    Returns one row per `conv_id` and `part` of up to `part_turns` turns; concatenating the `text`
    of all `n_parts` gives the conversation. `assistant_spans` is a loss mask: the character ranges
    of turns labelled assistant both before and after repair, including the closing token when the
    turn ends a message. The other columns hold the part's turn count, repair counts and cost.

    Turns are ordered by `turn` (nulls last), role and text hash. Duplicate rows are separate turns.
    A null or unknown role becomes the lowest-cost valid role, null text is treated as empty, and
    text is never truncated. Rows with a null `conv_id` form one conversation. Empty input gives
    empty output.
    """
    if part_turns < 2:
        raise ValueError("A part needs room for two turns.")
    matrices = np.array([costs.matrix(role) for role in repair.STATES])
    matrix_by_role = lit(matrices.reshape(len(matrices), -1).tolist())
    steps = transform("roles", lambda role: matrix_by_role[role])
    parts = _with_boundary_states(
        _split_conversations(turns, part_turns).withColumn("steps", steps),
        costs,
        part_turns,
    )

    def render(part: dict) -> Iterator[dict]:
        roles, cost = _find_min_cost_path(matrices[part["roles"]], part, costs)
        yield {"repair_cost": cost} | _render_part(part, roles, template, costs)

    rendered_df = _flat_map_rows(parts.drop("steps"), render, _RENDERED_SCHEMA)
    return rendered_df.select("conversation.conv_id", *rendered_df.columns[1:])


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split each `conversation` into parts, collecting the ordered `roles` and `texts` of each."""
    role_name = lower(trim("role"))
    role = lit(repair.UNKNOWN)
    for role_id, aliases in ROLE_ALIASES.items():
        role = when(role_name.isin(*aliases), role_id).otherwise(role)
    normalized_df = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        "turn",
        role.alias("role"),
        xxhash64("text").alias("text_hash"),
        coalesce("text", lit("")).alias("text"),
    )

    def split_into_parts(groups: Groups) -> DataFrame:
        follows_answer = {"follows_answer": Lag(f"role = {ASSISTANT} AND text <> ''")}
        ordered = groups.ordered(["turn", "role", "text_hash"]).scan(follows_answer)
        numbered_df = ordered.derive(
            {"part": f"({POSITION} - 1) DIV {part_turns}"}
        ).rows
        return numbered_df.groupBy("conversation", "part").agg(
            _collect_sorted(POSITION, "role").alias("roles"),
            _collect_sorted(POSITION, "text").alias("texts"),
            min_by("follows_answer", POSITION).alias("follows_answer"),
        )

    return apply_per_group(normalized_df, ["conversation"], split_into_parts)


def _with_boundary_states(
    parts: DataFrame, costs: RepairCosts, fan_in: int
) -> DataFrame:
    """Add `n_parts` and each part's `entry` and `exit` states (null at conversation start/end)."""
    non_first_parts = parts.filter("part > 0").groupBy("conversation")
    multipart = measure(non_first_parts.agg((F.max("part") + 1).alias("n_parts")))
    if not multipart.count:
        return parts.selectExpr(
            "*", "1L AS n_parts", "int(NULL) AS entry", "int(NULL) AS exit"
        )

    def compose_steps(part: dict) -> Iterator[dict]:
        yield {"step": repair.compose_cost_matrices(_transition_matrices(part)).ravel()}

    def propagate_states(group: dict) -> Iterator[dict]:
        inner_states = _find_min_cost_path(_transition_matrices(group), group, costs)[
            0
        ][:-1]
        boundaries = zip(
            [group["entry"], *inner_states], [*inner_states, group["exit"]]
        )
        for part, states in enumerate(boundaries, group["part"] * fan_in):
            yield {"part": part} | dict(zip(("entry", "exit"), states))

    steps_df = matched(
        parts.select("conversation", "part", "steps"), multipart, "conversation"
    )
    groups = materialize(
        _flat_map_rows(steps_df, compose_steps, "part long, step array<double>")
        .groupBy("conversation", expr(f"part DIV {fan_in}").alias("group"))
        .agg(_collect_sorted("part", "step").alias("steps"))
        .withColumnRenamed("group", "part")
    )
    groups = _with_boundary_states(groups, costs, fan_in)
    states = _flat_map_rows(groups, propagate_states, "part long, entry int, exit int")
    states = measure(matched(materialize(states), multipart, "conversation"))
    return lookup_join(parts, states.for_join, ["conversation", "part"]).fillna(
        {"n_parts": 1}
    )


def _find_min_cost_path(
    steps: np.ndarray, part: dict, costs: RepairCosts
) -> tuple[list[int], float]:
    is_last = part["exit"] is None
    forced_exit_costs = np.array(
        [0 if state == part["exit"] else np.inf for state in repair.STATES]
    )
    terminal_costs = costs.closing() if is_last else forced_exit_costs
    return repair.find_min_cost_path(steps, part["entry"] or START, terminal_costs)


def _render_part(
    part: dict, roles: Sequence[int], template: ChatTemplate, costs: RepairCosts
) -> dict:
    """Render a part with repaired roles. Closing tokens are deferred to the next message or end."""
    fragments = []
    spans = []
    repair_counts = Counter(n_merged=0, n_relabelled=0, n_inserted=0)
    state, length = part["entry"] or START, 0
    is_answer = bool(part["follows_answer"]) and state == ASSISTANT

    def add_closing_token_to_mask() -> None:
        if is_answer:
            start = spans.pop()["start"] if spans else length
            spans.append(
                {"start": start, "end": length + len(template.closing.rstrip())}
            )

    def open_messages(prev_state: int, message_roles: Sequence[int]) -> str:
        openings = [
            template.opening.format(role=repair.ROLE_NAMES[role])
            for role in message_roles
        ]
        return template.closing.join(
            openings if prev_state == START else ["", *openings]
        )

    for original_role, role, text in zip(part["roles"], roles, part["texts"]):
        if costs.merges(state, role):
            prefix = template.between_merged
            repair_counts["n_merged"] += 1
        else:
            add_closing_token_to_mask()
            inserted_roles = repair.missing_roles_before(state, role)
            prefix = open_messages(state, [*inserted_roles, role])
            repair_counts["n_inserted"] += len(inserted_roles)
        repair_counts["n_relabelled"] += original_role != role
        fragments += [prefix, text.replace(*template.escape)]
        start, state = length + len(prefix), role
        length = start + len(fragments[-1])
        is_answer = original_role == role == ASSISTANT and bool(text)
        if is_answer:
            spans.append({"start": start, "end": length})
    if part["exit"] is None:
        add_closing_token_to_mask()
        fragments += [
            open_messages(state, repair.missing_closing_roles(state)),
            template.closing,
        ]
        repair_counts["n_inserted"] += len(repair.missing_closing_roles(state))
    return {
        "text": "".join(fragments),
        "assistant_spans": spans,
        "n_turns": len(roles),
        **repair_counts,
    }


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return array_sort(collect_list(struct(order_col, value_col)))[value_col]


def _transition_matrices(part: dict) -> np.ndarray:
    return np.reshape(part["steps"], (-1, len(repair.STATES), len(repair.STATES)))


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], added_schema: str
) -> DataFrame:
    """Flat-map `func` over the rows, returning `conversation` and the `added_schema` columns."""
    schema = StructType([df.schema["conversation"], *StructType.fromDDL(added_schema)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                input_rows = batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
                output_rows = [
                    row | result for row in input_rows for result in func(row)
                ]
                yield {
                    name: [row[name] for row in output_rows] for name in schema.names
                }

    return map_batches(df, process_batches, schema)
