"""Build nearest-neighbour graphs by NN-descent: a neighbour's neighbour is likely a neighbour (Dong et al., 2011).

In every iteration each node acts as a *hub* whose members are its forward and reverse neighbours. A local join compares
the members pairwise, and the resulting candidate edges are merged into the graph, keeping each node's best. The graph
is initialised from random groups instead. Two members whose edges to the hub both existed in the previous iteration
have already been compared, so the pair is skipped.

A node is a member of dozens of hubs, so hubs are processed in blocks: its vector is shuffled once per block rather than
once per hub, and only its best candidates from the whole block are shuffled back. Nodes are numbered within their
shard, and an edge is packed into one integer, with the distance in the high bits and the target's number in the low
bits, so that edges sort by distance.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from layerwatch.llm.batches import find_run_boundaries, mix_bits, expand_counts
from layerwatch.sources.storage import materialise

# Initialisation randomly partitions the nodes this many times into groups of about this size.
_RANDOM_DEALS, _RANDOM_GROUP = 3, 128

# Cosine distance, from 0 to 2, is quantised to this many units per 1.0. A node number and an edge fit into 63 bits.
_LENGTH_UNITS = 1 << 21
_NUMBER_BITS = 20
_EDGE_BITS = 43
_NUMBER_MASK = (1 << _NUMBER_BITS) - 1
_NO_EDGE = (1 << _EDGE_BITS) - 1

HubMembers = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays sorted by hub: the hub, a member's node number, and whether that member is new to the hub."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for NN-descent.

    Attributes:
        neighbours: Number of neighbours kept per node; a hub has up to twice as many members.
        max_steps: Maximum number of iterations after random initialisation.
        settled_share: Convergence threshold; stop when an iteration replaces less than this fraction of the edges.
        block_hubs: Approximate number of hubs that a task processes at a time.
    """

    neighbours: int = 24
    max_steps: int = 6
    settled_share: float = 0.1
    block_hubs: int = 4096


def pack_direction(vector: np.ndarray) -> bytes:
    """Quantise a non-zero vector's direction to int8, which is precise enough for selecting neighbours."""
    return (
        np.rint(127 * (vector.astype(float) / np.abs(vector).max()))
        .astype(np.int8)
        .tobytes()
    )


def build_knn_graph(
    nodes: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return the ``links`` of each ``node``: its nearest neighbours and its closest reverse neighbours.

    ``nodes`` has ``node``, ``first_id``, ``direction`` (see :func:`pack_direction`), ``shard`` and ``shard_size``.
    Links stay within a shard, and ties go to the lower ``first_id``. Nodes with no neighbours are omitted.
    """
    initial_columns = {
        "number": F.row_number().over(
            Window.partitionBy("shard").orderBy("first_id", "node")
        )
        - 1,
        "blocks": F.ceil(F.col("shard_size") / config.block_hubs),
        **dict.fromkeys(["old", "new"], F.array().cast("array<bigint>")),
    }
    graph = materialise(
        nodes.withColumns(initial_columns).select(
            "shard", "node", "direction", *initial_columns
        )
    )
    graph = _run_descent_step(graph, _sample_random_groups, config.neighbours)
    for _ in range(config.max_steps):
        graph = _run_descent_step(graph, _collect_neighbourhoods, config.neighbours)
        num_new, num_old = graph.agg(F.sum(F.size("new")), F.sum(F.size("old"))).first()
        if not num_new or num_new < config.settled_share * (num_new + num_old):
            break

    def build_links(block: pa.Table) -> pa.Table:
        block = _sort_by_node(block)
        hub, member, _ = _collect_neighbourhoods(block, config.neighbours)
        node_ids = block["node"].to_numpy()
        bounds = find_run_boundaries(hub)
        return pa.table(
            {
                "node": node_ids[hub[bounds[:-1]]],
                "links": pa.ListArray.from_arrays(bounds, node_ids[member]),
            }
        )

    links_df = _group_into_blocks(
        graph.drop("direction"), config.neighbours
    ).applyInArrow(build_links, "node bigint, links array<bigint>")
    return links_df.withColumn("links", F.sort_array("links"))


def _run_descent_step(
    graph: DataFrame,
    get_members: Callable[[pa.RecordBatch, int], HubMembers],
    neighbours: int,
) -> DataFrame:
    """Run one NN-descent iteration, splitting each node's best edges into ``old`` (retained) and ``new`` (added)."""

    def generate_candidates(block: pa.Table) -> pa.Table:
        block = _sort_by_node(block)
        node_idx, edges = _local_join(block, get_members(block, neighbours), neighbours)
        bounds = find_run_boundaries(node_idx)
        node_keys = pa.table(
            block.select(["shard", "number"]).take(node_idx[bounds[:-1]])
        )
        return node_keys.append_column("edges", pa.ListArray.from_arrays(bounds, edges))

    candidates = _group_into_blocks(graph.drop("node"), neighbours).applyInArrow(
        generate_candidates, "shard long, number int, edges array<long>"
    )
    candidates = candidates.groupBy("shard", "number").agg(
        F.flatten(F.collect_list("edges")).alias("offered")
    )
    current_edges = F.concat("old", "new")
    best_edges = F.slice(
        F.sort_array(F.array_union(current_edges, F.coalesce("offered", F.array()))),
        1,
        neighbours,
    )
    merged = graph.join(candidates, ["shard", "number"], "left").withColumn(
        "best", best_edges
    )
    merged = merged.withColumns(
        {
            "old": F.array_intersect("best", current_edges),
            "new": F.array_except("best", current_edges),
        }
    )
    return materialise(merged.select(graph.columns))


def _group_into_blocks(graph: DataFrame, neighbours: int) -> GroupedData:
    """Replicate each node to every block of its shard, and group by shard and block.

    Each copy keeps only the edges from or to the block's hubs, plus ``worst``, the edge that a candidate must beat.
    """

    def is_hub(node_idx: Column) -> Column:
        return node_idx % F.col("blocks") == F.col("block")

    def is_incident_to_hub(edge: Column) -> Column:
        return F.col("is_hub") | is_hub(edge.bitwiseAND(_NUMBER_MASK))

    current_edges = F.concat("old", "new")
    df = graph.withColumn(
        "worst",
        F.when(
            F.size(current_edges) == neighbours, F.array_max(current_edges)
        ).otherwise(_NO_EDGE),
    )
    df = df.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    df = df.withColumn("is_hub", is_hub(F.col("number")))
    df = df.withColumns(
        {name: F.filter(name, is_incident_to_hub) for name in ("old", "new")}
    )
    return df.drop("blocks").groupBy("shard", "block")


def _sort_by_node(block: pa.Table) -> pa.RecordBatch:
    """Sort a block so that each node's row index equals its ``number``."""
    if len(block) > _NUMBER_MASK:
        raise ValueError(f"a shard may hold at most {_NUMBER_MASK} vectors")
    return pa.concat_batches(block.sort_by("number").to_batches())


def _sample_random_groups(block: pa.RecordBatch, neighbours: int) -> HubMembers:
    """Return the random groups assigned to this block. All blocks of a shard compute the same grouping."""
    num_nodes = len(block)
    num_groups = -(-len(block) // max(_RANDOM_GROUP, 2 * neighbours))
    round_idx, member = expand_counts(np.full(_RANDOM_DEALS, num_nodes))
    hashes = mix_bits(mix_bits(np.arange(len(member), dtype=np.uint64)))
    hub = round_idx * num_groups + (hashes % np.uint64(num_groups)).astype(int)
    selected = np.flatnonzero(np.asarray(block["is_hub"])[hub % num_nodes])
    selected = selected[np.argsort(hub[selected], kind="stable")]
    return hub[selected], member[selected], np.ones(len(selected), bool)


def _collect_neighbourhoods(block: pa.RecordBatch, neighbours: int) -> HubMembers:
    """Return the neighbours and closest reverse neighbours of each hub in the block."""
    edge_lists = pa.concat_arrays([block["old"], block["new"].cast(block["old"].type)])
    is_new, src = np.divmod(edge_lists.value_parent_indices().to_numpy(), len(block))
    distance, dst = np.divmod(edge_lists.flatten().to_numpy(), 1 << _NUMBER_BITS)
    hub, member = np.r_[src, dst], np.r_[dst, src]
    priority = np.r_[np.full(len(src), -1), distance]
    is_new = np.tile(is_new == 1, 2)

    selected = np.flatnonzero(np.asarray(block["is_hub"])[hub])
    selected = selected[
        np.unique(hub[selected] << _NUMBER_BITS | member[selected], return_index=True)[
            1
        ]
    ]
    selected = selected[np.lexsort((priority[selected], hub[selected]))]
    selected = selected[_ranks(hub[selected]) < 2 * neighbours]
    return hub[selected], member[selected], is_new[selected]


def _local_join(
    block: pa.RecordBatch, hub_members: HubMembers, neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each hub's members pairwise and return each node's best candidate edges that beat its ``worst``.

    The result is two parallel arrays, node numbers and edges, sorted by node and then by edge.
    """
    hub, member, is_new = hub_members
    directions = np.frombuffer(
        b"".join(block["direction"].to_pylist()), np.int8
    ).reshape(len(block), -1)
    worst_edges = block["worst"].to_numpy()
    candidates = [np.empty(0, np.int64)]
    for start, stop in pairwise(find_run_boundaries(hub).tolist()):
        member_idx = member[start:stop]
        new_mask = is_new[start:stop]
        if new_mask.any():
            # Dot products of small integers are exact in double precision, so every task computes the same edge value.
            vectors = directions[member_idx].astype(float)
            dot_products = vectors @ vectors.T
            cosines = dot_products / np.sqrt(
                np.outer(dot_products.diagonal(), dot_products.diagonal())
            )
            edges = ((1 - cosines) * _LENGTH_UNITS).astype(
                np.int64
            ) << _NUMBER_BITS | member_idx
            np.fill_diagonal(edges, _NO_EDGE)
            is_candidate = (edges < worst_edges[member_idx, None]) & (
                new_mask[:, None] | new_mask
            )
            candidates.append((member_idx[:, None] << _EDGE_BITS | edges)[is_candidate])
    sorted_candidates = np.sort(np.concatenate(candidates))
    node_idx, unique_edges = np.divmod(
        sorted_candidates[find_run_boundaries(sorted_candidates)[:-1]], 1 << _EDGE_BITS
    )
    is_top_k = _ranks(node_idx) < neighbours
    return node_idx[is_top_k], unique_edges[is_top_k]


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Return each item's 0-based position within its run of equal keys."""
    return expand_counts(np.diff(find_run_boundaries(keys)))[1]
