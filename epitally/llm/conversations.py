"""Detect faults in chat transcripts and repair their role order.

Spark sorts the turns, detects faults and applies the edits. Python receives only a shape string,
with one character per turn, and runs :mod:`epitally.llm.edit_search` once per distinct shape in a
batch.

A conversation too large for one row is sorted across partitions and split into parts. Each part is
searched for every pair of entry and goal states, and the resulting 4x4 cost matrices determine the
states at the part boundaries. The edits are identical to those from a single search over the whole
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    right,
    rtrim,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from epitally.llm.edit_search import (
    AFTER_ASSISTANT,
    END,
    MUST_GO,
    START,
    STATES,
    EditSearch,
    crossing_prices,
    find_boundary_states,
    apply_edits,
)
from epitally.llm.frames import (
    broadcast_if_small,
    text_digest,
    checkpoint_rows,
    text_or_empty,
)
from epitally.operators.balance import rebalance_before_explode
from epitally.operators.joins import null_safe_join
from epitally.operators.ordering import OrderedRows

FAULTS = ("blank", "duplicate", "truncated")
REPAIR_METRICS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SORTED_CHARACTERS = 64
_SIZE_ROW_BYTES = 128
_STEP_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)

_OrderFn = Callable[[DataFrame, Sequence[str]], OrderedRows]


def repair_conversations(
    turns: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_turns: int = 1024,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    Deleting a turn costs 3, inserting an empty turn or changing a role costs 2, and keeping a
    truncated turn adds 1. Roles are identified by their first letter. Each turn is flagged with the
    first fault that applies: ``blank``, ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always
    deleted.

    The output has ``conv_id``, ``part``, ``is_whole``, a count per fault, ``gaps`` (missing turn
    numbers), ``illegal`` (invalid role transitions), ``cost``, ``audit`` (the minimum-cost edit
    script, one initial per edit, with ties broken by ASCII order) and the repaired ``messages``.
    Each row holds at most ``part_turns`` turns and about ``part_bytes`` bytes; larger conversations
    span multiple rows.

    Turns are ordered by turn number (nulls first), then role, then text prefix. A null role is
    treated as unknown, null text as blank, and a repeated row as a duplicate. Rows with a null id
    form one conversation. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < part_turns <= part_bytes:
        raise ValueError("A part needs room for a turn, and a byte for each turn")
    turns_df = turns.select(
        col(id_col).alias("conv_id"),
        col(turn_col).cast("bigint").alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    ).withColumn("weight", octet_length("text") + -(-part_bytes // part_turns))
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum("weight").alias("size"))
    oversized_df = broadcast_if_small(
        checkpoint_rows(sizes_df.where(col("size") > part_bytes)), _SIZE_ROW_BYTES
    )

    parts_df = _build_single_parts(
        null_safe_join(turns_df, oversized_df, ["conv_id"], "anti")
    )
    if not oversized_df.isEmpty():
        oversized_turns_df = null_safe_join(turns_df, oversized_df, ["conv_id"])
        parts_df = parts_df.unionByName(
            _split_large_conversations(oversized_turns_df, part_bytes)
        )
    repair = arrow_udf(_search_repairs, from_arrow_type(_REPAIR_TYPE))(
        "shape", "entry", "goal"
    )
    messages_sql = """
        transform(repair.steps, step -> named_struct(
            'role', nvl(step.role, get(turns, step.source).role),
            'text', nvl(get(turns, step.source).text, '')))
    """
    return parts_df.withColumn("repair", repair).selectExpr(
        "conv_id",
        "part",
        "is_whole",
        *REPAIR_METRICS[:-1],
        "repair.cost",
        "repair.audit",
        f"{messages_sql} AS messages",
    )


def summarise_repairs(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_conversations` output into metrics and ``audit`` per conversation.

    ``repaired_sha256`` is the digest of the messages formatted as ``role:text`` lines. Partial
    SHA-256 digests cannot be combined, so the parts of a large conversation are hashed
    sequentially.
    """
    lines = expr(
        "array_join(transform(messages, own -> own.role || ':' || own.text), '\\n')"
    )
    formatted_df = parts.select(
        "conv_id", *REPAIR_METRICS, "audit", lines.alias("lines"), "part", "is_whole"
    )
    single_part_df = formatted_df.where("is_whole").select(
        "conv_id", *REPAIR_METRICS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    schema = single_part_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_part_summaries(group)}], arrow_schema
            )

    multi_part_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    return single_part_df.union(
        multi_part_df.sortWithinPartitions("conv_id", "part").mapInArrow(
            merge_parts, schema
        )
    )


def _build_single_parts(turns_df: DataFrame) -> DataFrame:
    """Aggregate conversations that each fit in one part, using a single shuffle."""
    annotated_df = _annotate_turns(
        rebalance_before_explode(turns_df, "conv_id"),
        lambda df, sort_cols: OrderedRows(df, tuple(sort_cols), None),
    )
    boundary_cols = {
        "is_whole": lit(True),
        "entry": lit(START),
        "goal": lit(AFTER_ASSISTANT),
    }
    return _aggregate_parts(annotated_df, part="0L", closes="true").withColumns(
        boundary_cols
    )


def _split_large_conversations(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split large conversations into parts and assign each part its entry and goal states."""
    with_ids_df = checkpoint_rows(
        turns_df.withColumn("row_id", monotonically_increasing_id())
    )
    annotated_df = _annotate_turns(
        with_ids_df, lambda df, sort_cols: OrderedRows.by(df, [*sort_cols, "row_id"])
    )
    split_df = _aggregate_parts(
        annotated_df, part=f"start DIV {part_bytes}", closes="start + weight = size"
    )
    parts_df = checkpoint_rows(rebalance_before_explode(split_df, "conv_id", "part"))

    costs = arrow_udf(_compute_cost_matrices, "array<double>")("shape").alias("prices")
    schema = parts_df.selectExpr(
        "conv_id", "part", "0 AS entry", "0 AS goal"
    ).schema.toNullable()
    costs_df = parts_df.select("conv_id", "part", costs)
    boundary_states_df = costs_df.groupBy("conv_id").applyInArrow(
        _assign_boundary_states, schema
    )
    return null_safe_join(parts_df, boundary_states_df, ["conv_id", "part"]).withColumn(
        "is_whole", lit(False)
    )


def _annotate_turns(turns_df: DataFrame, order_fn: _OrderFn) -> DataFrame:
    """Add ``fault``, the weight offset ``start``, and the previous turn's number and role initial."""
    text_prefix = left("text", lit(_SORTED_CHARACTERS)).alias("beginning")
    dedup_key = struct("role", text_prefix, text_digest(col("text")).alias("digest"))
    keyed_df = turns_df.withColumns(
        {"said": dedup_key, "initial": expr("left(role, 1)")}
    )
    ordered_by_key = order_fn(keyed_df, ["conv_id", "said", "turn"])
    ranked_df = ordered_by_key.with_position("copy_no", ["conv_id", "said"]).result()
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault_sql = """
        CASE WHEN ending = '' THEN 'blank'
             WHEN copy_no > 0 THEN 'duplicate'
             WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END
    """
    return (
        order_fn(ranked_df, ["conv_id", "turn", "said", "copy_no"])
        .with_sums_before({"start": col("weight")}, ["conv_id"])
        .with_previous({"prior_turn": "turn", "prior_initial": "initial"}, ["conv_id"])
        .result()
        .withColumn("ending", last_char)
        .withColumn("fault", expr(fault_sql))
    )


def _aggregate_parts(annotated_df: DataFrame, part: str, closes: str) -> DataFrame:
    """Collect each part's ``turns``, count its faults and encode its ``shape`` string."""
    role_sql = "IF(initial IN ('s', 'u', 'a'), initial, 'o')"
    kind_sql = f"""
        CASE WHEN fault IS NULL THEN {role_sql}
             WHEN fault = 'truncated' THEN translate({role_sql}, 'suao', 'SUAO')
             ELSE '{MUST_GO}' END
    """
    return (
        annotated_df.withColumns({"part": expr(part), "kind": expr(kind_sql)})
        .groupBy("conv_id", "part")
        .agg(
            expr("sum(greatest(try_subtract(turn, prior_turn) - 1, 0)) AS gaps"),
            *[expr(f"count_if(fault = '{fault}') AS {fault}") for fault in FAULTS],
            expr(
                "count_if(prior_initial || initial NOT IN ('su', 'ua', 'au')) AS illegal"
            ),
            expr("sort_array(collect_list(struct(start, kind, role, text))) AS turns"),
            expr(f"IF(any({closes}), '{END}', '') AS shape"),
        )
        .withColumn("shape", expr("array_join(turns.kind, '') || shape"))
    )


def _search_repairs(shapes: pa.Array, entries: pa.Array, goals: pa.Array) -> pa.Array:
    @cache
    def find_repair(shape: str, entry_state: int, goal_state: int) -> tuple:
        edit_script, cost, _ = EditSearch(shape, goal_state).cheapest(entry_state)
        return cost, edit_script, list(apply_edits(shape, entry_state, edit_script))

    columns = (column.to_pylist() for column in (shapes, entries, goals))
    return pa.array(map(find_repair, *columns), _REPAIR_TYPE)


def _compute_cost_matrices(shapes: pa.Array) -> pa.Array:
    cost_matrices = map(cache(crossing_prices), shapes.to_pylist())
    return pa.array(
        [matrix.ravel() for matrix in cost_matrices], pa.list_(pa.float64())
    )


def _assign_boundary_states(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by("part")
    costs = parts["prices"].combine_chunks().flatten().to_numpy()
    states = pa.array(
        find_boundary_states(costs.reshape(-1, len(STATES), len(STATES))), pa.int32()
    )
    keys = parts.select(["conv_id", "part"])
    return keys.append_column("entry", states[:-1]).append_column("goal", states[1:])


def _merge_part_summaries(parts: Iterator[dict]) -> dict:
    metrics, edit_scripts = dict.fromkeys(REPAIR_METRICS, 0), []
    digest, separator = hashlib.sha256(), b""
    for part in parts:
        metrics = {name: total + part[name] for name, total in metrics.items()}
        edit_scripts.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"].encode())
            separator = b"\n"
    return {
        **metrics,
        "audit": "".join(edit_scripts),
        "repaired_sha256": digest.hexdigest(),
    }
