"""Select the highest-scoring root-to-leaf branches of reply trees.

A message has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Ancestors are resolved by
pointer doubling, so a branch of a thousand turns takes ten self-join passes. These joins are keyed by message and
shuffle only ids. Texts are joined last, in one shuffle by conversation, after large trees have been pruned to their
selected branches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.corpus import text_or_empty
from rollcall.llm.expressions import let_bind
from rollcall.operators.counting import filter_not_null
from rollcall.operators.joins import find_hot_keys, salted_join
from rollcall.operators.picks import top_n_per_group
from rollcall.runtime import stage

LARGE_TREE_THRESHOLD = 10_000

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_KEYS = ["conv_id", "leaf_id"]

JoinFunction = Callable[..., DataFrame]


def chain_turns(turns: DataFrame) -> DataFrame:
    """Convert linear transcripts (``conv_id``, ``turn``, ``role``, ``text``) to parent-linked messages.

    Every row, including duplicates, becomes a message whose parent is the previous row. Rows are ordered by turn,
    role and text, with nulls last.
    """
    window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    row_number = F.row_number().over(window)
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        (row_number - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def select_best_branches(
    messages: DataFrame, branches: int = 1, large_tree: int = LARGE_TREE_THRESHOLD
) -> DataFrame:
    """Return the top ``branches`` per conversation as ``conv_id``, ``leaf_id``, ``rank``, ``score`` and ``turns``.

    A branch's score is the mean of its message scores, ignoring null and NaN. Unscored branches rank last; ties go
    to the longer branch, then to the smaller leaf id. ``turns`` holds role and text in root-to-leaf order, with
    nulls replaced by empty strings.

    A message whose parent is null or missing is a root. Rows with a null conversation or message id are dropped,
    as are messages whose parent links lead into a cycle. Rows that share an id are deduplicated, keeping the
    highest score.

    Trees with more than ``large_tree`` rows are spread across tasks to mitigate skew. This affects the query plan
    but not the result.
    """
    return _select_best_branches(messages, messages, branches, large_tree)


def build_transcript_branches(turns: DataFrame) -> DataFrame:
    """Compute ``select_best_branches(chain_turns(turns))`` without shuffling text to build the parent links."""
    return _select_best_branches(
        chain_turns(turns.withColumn("text", F.lit(""))),
        chain_turns(turns),
        1,
        LARGE_TREE_THRESHOLD,
    )


def _select_best_branches(
    links: DataFrame, messages: DataFrame, branches: int, large_tree: int
) -> DataFrame:
    links = _select_valid_messages(links)
    large_tree_ids = stage(
        find_hot_keys(links, ["conv_id"], large_tree).select("conv_id")
    )
    # A message can only be a hot key if its conversation is one, so salting is only needed for large trees.
    has_large_trees = not large_tree_ids.isEmpty()
    paths = stage(
        _select_best_paths(
            stage(_deduplicate_messages(links)),
            branches,
            salted_join if has_large_trees else DataFrame.join,
        )
    )

    texts = _select_valid_messages(
        messages,
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    if has_large_trees:
        texts = _prune_large_trees(texts, large_tree_ids, paths)
    trees = (
        _deduplicate_messages(texts.repartition("conv_id"))
        .groupBy("conv_id")
        .agg(
            F.collect_list(
                F.struct("message_id", F.struct("role", "text").alias("turn"))
            ).alias("tree")
        )
    )
    turns = _lookup_path_turns(F.col("path"), F.col("tree"))
    return trees.join(paths, "conv_id").select(
        *_BRANCH_KEYS, "rank", "score", turns.alias("turns")
    )


def _select_valid_messages(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    score = F.nanvl(F.col("score").cast("double"), F.lit(None))
    return filter_not_null(messages, *_MESSAGE_KEYS).select(
        *_MESSAGE_KEYS, score.alias("score"), "parent_id", *extra_cols
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    tiebreak_cols = [
        name for name in messages.columns if name not in (*_MESSAGE_KEYS, "score")
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*_MESSAGE_KEYS).orderBy(F.desc("score"), *tiebreak_cols)
    )
    return (
        messages.withColumn("version", row_number)
        .filter(F.col("version") == 1)
        .drop("version")
    )


def _select_best_paths(
    links: DataFrame, branches: int, join_fn: JoinFunction
) -> DataFrame:
    """Return the top branches per conversation, with their message ids in root-to-leaf order as ``path``."""
    root_to_leaf = F.sort_array(
        F.collect_list(F.struct("height", "message_id")), asc=False
    )
    mean_score = F.avg(F.col("score").try_cast("decimal(28,10)")).cast("double")
    paths = (
        join_fn(
            _expand_paths(links.drop("score"), join_fn),
            links.drop("parent_id"),
            _MESSAGE_KEYS,
        )
        .groupBy(*_BRANCH_KEYS)
        .agg(mean_score.alias("score"), root_to_leaf["message_id"].alias("path"))
    )
    order_by = [F.desc_nulls_last("score"), F.size("path").desc(), "leaf_id"]
    return top_n_per_group(paths, ["conv_id"], order_by, branches).withColumnRenamed(
        "position", "rank"
    )


def _expand_paths(links: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Return one row per message per branch, with the message's ``height`` above the leaf."""
    parents = links.select("conv_id", F.col("parent_id").alias("message_id"))
    jump_tables, rootless_messages = _build_ancestor_jump_tables(links, join_fn)
    leaves = links.join(
        parents.union(rootless_messages).distinct(), _MESSAGE_KEYS, "left_anti"
    )
    leaves = leaves.withColumn("leaf_id", F.col("message_id"))
    path_nodes = stage(
        leaves.select(*_BRANCH_KEYS, "message_id", F.lit(0).alias("height"))
    )
    for level, jump_table in enumerate(jump_tables):
        ancestors = join_fn(path_nodes, jump_table, _MESSAGE_KEYS).select(
            *_BRANCH_KEYS,
            F.col("ancestor").alias("message_id"),
            (F.col("height") + 2**level).alias("height"),
        )
        path_nodes = path_nodes.union(stage(ancestors))
    return path_nodes


def _build_ancestor_jump_tables(
    links: DataFrame, join_fn: JoinFunction
) -> tuple[list[DataFrame], DataFrame]:
    """Return jump tables of each message's 1st, 2nd, 4th, 8th ... ``ancestor``, and the messages with no root.

    In a tree, each doubling drops some messages that have no ancestor at that distance. Once the table stops
    shrinking, it is therefore empty or contains only messages whose parent links lead into a cycle.
    """
    existing_ids = links.select("conv_id", F.col("message_id").alias("parent_id"))
    replies = join_fn(links, existing_ids, ["conv_id", "parent_id"], "left_semi")
    jump_table = stage(replies.withColumnRenamed("parent_id", "ancestor"))
    jump_tables, prev_row_count = [], None
    while (row_count := jump_table.count()) not in (0, prev_row_count):
        jump_tables.append(jump_table)
        next_hop = jump_table.select(
            "conv_id", F.col("message_id").alias("halfway"), "ancestor"
        )
        doubled = join_fn(
            jump_table.withColumnRenamed("ancestor", "halfway"),
            next_hop,
            ["conv_id", "halfway"],
        )
        jump_table = stage(doubled.drop("halfway"))
        prev_row_count = row_count
    return jump_tables, jump_table.select(*_MESSAGE_KEYS)


def _prune_large_trees(
    texts: DataFrame, large_tree_ids: DataFrame, paths: DataFrame
) -> DataFrame:
    """Prune large trees to one row per message on their ``paths``, leaving other trees unchanged."""

    def filter_by_large_trees(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(F.broadcast(large_tree_ids), "conv_id", how)

    selected_ids = filter_by_large_trees(paths).select(
        "conv_id", F.explode("path").alias("message_id")
    )
    return filter_by_large_trees(texts, "left_anti").unionByName(
        _deduplicate_messages(filter_by_large_trees(texts)).join(
            selected_ids, _MESSAGE_KEYS, "left_semi"
        )
    )


def _lookup_path_turns(path: Column, tree: Column) -> Column:
    """Look up the turn for each id in ``path``. Uses a sort-merge because Spark map lookups are linear scans."""

    def tag_ids(ids: Column, is_path: bool) -> Column:
        side = F.lit(is_path).alias("is_step")
        return F.transform(
            ids,
            lambda message_id, i: F.struct(message_id.alias("id"), side, i.alias("at")),
        )

    def find_tree_indices(merged: Column) -> Column:
        def pair_indices(entry: Column, i: Column) -> Column:
            pair = F.struct(
                entry["at"].alias("on_path"),
                F.get(merged, i - 1)["at"].alias("in_tree"),
            )
            return F.when(entry["is_step"], pair)

        return F.sort_array(F.array_compact(F.transform(merged, pair_indices)))[
            "in_tree"
        ]

    merged = F.sort_array(
        F.concat(tag_ids(tree["message_id"], False), tag_ids(path, True))
    )
    return F.transform(let_bind(merged, find_tree_indices), lambda i: tree[i]["turn"])
