"""Connected components of graphs whose edges connect adjacent layers of a print.

Layers are partitioned into slabs (ranges of consecutive layers) and each slab is solved independently. Only nodes on
a slab's top and bottom layers can connect to other slabs, so only those are passed to the next level, where each
slab spans many slabs of the previous level. A task never processes more than a few dozen layers' worth of nodes,
and the number of levels is known up front.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.kernels.density import label_connected_components
from layerwatch.sources.storage import materialise

SLAB_LAYERS = 128

_NUMBER_BITS = 31


def node(layer: Column, number: Column) -> Column:
    """Encode a layer and a non-negative node number as a node id that sorts by layer, then by number."""
    return F.shiftleft(layer.cast("long"), _NUMBER_BITS) + number


def extract_layer(node_id: Column | str) -> Column:
    """Extract the layer from a node id."""
    return F.shiftright(node_id, _NUMBER_BITS)


def extract_node_number(node_id: Column | str) -> Column:
    """Extract the node number from a node id."""
    return F.pmod(node_id, F.lit(2**_NUMBER_BITS))


def find_layered_components(
    edges: DataFrame, layer_extent: int, slab_layers: int = SLAB_LAYERS
) -> DataFrame:
    """Map each ``print_id`` and ``node`` to ``root``, the minimum node id in its connected component.

    Args:
        edges: ``print_id``, ``node`` and ``other``, a node in the same layer or the layer below.
        layer_extent: Estimated range of the layers; only affects how the work is partitioned.
        slab_layers: Number of layers per slab at the first level, and the growth factor for each further level.
    """

    def solve_level(level_edges: DataFrame, slab_size: int) -> DataFrame:
        is_last_level = slab_size > layer_extent
        slab = (
            F.lit(0).cast("long")
            if is_last_level
            else floor_div(F.col("slab"), slab_layers)
        )
        local = find_components_per_group(
            level_edges.withColumn("slab", slab), ["print_id", "slab"]
        )
        if is_last_level:
            return local.drop("slab")

        local = materialise(local)
        on_boundary = F.pmod(extract_layer("node") + 1, F.lit(slab_size)) == 0
        merged = materialise(
            solve_level(
                local.filter(on_boundary).withColumnRenamed("root", "other"),
                slab_size * slab_layers,
            )
        )
        root_mapping = merged.select(
            "print_id", F.col("node").alias("root"), F.col("root").alias("lowest")
        )
        interior = local.filter(~on_boundary).join(
            root_mapping, ["print_id", "root"], "left"
        )
        interior = interior.select(
            "print_id", "node", F.coalesce("lowest", "root").alias("root")
        )
        return interior.unionByName(merged.filter(on_boundary))

    return solve_level(
        edges.select("print_id", "node", "other", extract_layer("node").alias("slab")),
        slab_layers,
    )


def find_components_per_group(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node id in its component, within each group of ``keys``.

    Edges connect ``node`` to ``other``. Groups are processed in memory, so they must be small.
    """

    def label(group: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [group.column("node").to_numpy(), group.column("other").to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            label_connected_components(len(nodes), *np.split(node_indices, 2))
        ]
        key_table = group.select(list(keys)).take(np.zeros(len(nodes), int))
        return key_table.append_column("node", [nodes]).append_column("root", [roots])

    return edges.groupBy(*keys).applyInArrow(
        label, edges.select(*keys, "node").schema.toNullable().add("root", "long")
    )
