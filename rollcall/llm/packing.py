"""Pack document pieces into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces' squared
lengths. Pieces are hash-partitioned into shards of a fixed expected size, each with the corpus's length distribution.
Shards are packed independently, longest piece first, at a cost of about one partially filled sequence per shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_groups
from rollcall.runtime import stage

PIECES_PER_SHARD = 8000

_SEQUENCE_IDS_PER_SHARD = 1 << 24


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities, and the heuristic for choosing among sequences where a piece fits within all three.

    Capacities are normalised to 1 and weighted by ``weights``. ``norm`` picks the sequence with the smallest residual
    after placing the piece. ``dot`` picks the one whose residual has the smallest dot product with the piece's demand,
    i.e. the least spare capacity in the dimensions it needs. Attention capacity defaults to the cost of one
    full-length piece.
    """

    max_tokens: int = 4096
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    choice: Literal["norm", "dot"] = "dot"

    def __post_init__(self) -> None:
        if self.choice not in ("norm", "dot") or self.capacity.min() < 1:
            raise ValueError(
                "choice must be 'norm' or 'dot', and every capacity at least 1"
            )

    @property
    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    @property
    def longest_piece(self) -> int:
        return min(self.max_tokens, math.isqrt(self.capacity[2]))


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, is assigned exactly once, and a sequence's pieces are contiguous from offset 0.
    Ties go to the smaller id and the earlier sequence. A null length is treated as 0; a length greater than
    ``config.longest_piece`` fails the job.
    """
    staged = stage(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    )

    def pack_shard(shard: pa.Table) -> dict:
        rows = shard["row"].combine_chunks()
        doc_ids, piece_ids, lengths = (
            rows.field(name).fill_null(0).to_numpy()
            for name in ("doc_id", "piece", "length")
        )
        order = np.lexsort((piece_ids, doc_ids, -lengths))
        sequence_ids, offsets = pack_best_fit(lengths[order], config)
        base_id = shard["shard"][0].as_py() * _SEQUENCE_IDS_PER_SHARD
        return {
            "row": rows.take(order),
            "sequence_id": base_id + sequence_ids,
            "offset": offsets,
        }

    sharded = staged.withColumn("shard", _assign_shard(staged, pieces_per_shard))
    schema = f"{staged.schema.toDDL()}, sequence_id long, offset long"
    return map_groups(sharded, ["shard"], pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` into one row per ``sequence_id``.

    Each row also lists the ``doc_ids`` and ``offsets`` of its pieces, for building the attention mask.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence id and offset of each."""
    if lengths.max(initial=0) > config.longest_piece:
        raise ValueError(
            f"A piece of {lengths.max()} tokens fits no sequence; cut at {config.longest_piece}"
        )
    capacity = config.capacity
    scale = np.array(config.weights) / capacity.astype(float) ** 2
    residuals = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero(
            (residuals[:, :num_sequences] >= demand).all(axis=0)
        )
        if len(candidates):
            available = residuals[:, candidates].astype(float)
            slack = (
                (available - demand) ** 2
                if config.choice == "norm"
                else available * demand
            )
            sequence_id = candidates[np.argmin(scale @ slack)]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = (
            sequence_id,
            config.max_tokens - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand[:, 0]
    return sequence_ids, offsets


def _assign_shard(staged: DataFrame, pieces_per_shard: int) -> Column:
    """Hash-partition pieces by id so that packing is deterministic.

    Falls back to hashing the row position if duplicate ids cause an oversized shard.
    """
    num_shards = F.lit(max(1, math.ceil(staged.count() / pieces_per_shard)))
    shard_by_id = F.pmod(F.xxhash64("row.doc_id", "row.piece"), num_shards)
    if (
        staged.groupBy(shard_by_id)
        .count()
        .filter(F.col("count") > 2 * pieces_per_shard)
        .isEmpty()
    ):
        return shard_by_id
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_shards)
