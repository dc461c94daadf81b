"""Test the two-level state machines across arrival orders and micro-batch boundaries. No Spark session is needed."""

import random
from functools import partial

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwatch.streaming import repair
from tests.support.steps import KeyedStateHarness, split_into_micro_batches

seeded_rngs = st.integers().map(random.Random)


def make_frame_rows(layers, rng, odd_sizes=0.1):
    widths = (2 if rng.random() < odd_sizes else 1 for _ in layers)
    return [
        {
            "arrival_id": arrival_id,
            "layer": layer,
            "height": 1,
            "width": width,
            "pixels": b"%d" % arrival_id,
        }
        for arrival_id, (layer, width) in enumerate(zip(layers, widths))
    ]


class RepairHarness:
    """Simulate the block state and three levels of block boundary state for a single tile."""

    def __init__(self, span):
        self.spans = [span, 2 * span, 6 * span]
        self.blocks = KeyedStateHarness(
            partial(repair.update_block, span), lambda row: (row["layer"] // span,)
        )
        self.seams = {
            span: KeyedStateHarness(
                repair.update_seams, lambda row: (row["block"], row["span"])
            )
            for span in self.spans
        }

    def across(self, changes):
        """Route block changes to each boundary level and return the resulting (span, change) pairs."""
        edge_rows = [
            {"print_id": "p", "tile_id": 0, **change._asdict()}
            for change in changes
            if change.pixels
        ]
        return [
            (span, change)
            for indices, blocks, span in (
                repair.compute_boundary_routes(pd.DataFrame(edge_rows), self.spans)
                if edge_rows
                else ()
            )
            for change in self.seams[span](
                [
                    {**edge_rows[i], "block": b, "span": span}
                    for i, b in zip(indices, blocks)
                ]
            )
        ]

    def states(self):
        return [
            frames
            for harness in (self.blocks, *self.seams.values())
            for _, frames in harness.states.values()
        ]


@settings(max_examples=100)
@given(seeded_rngs, st.integers(1, 9), st.integers(1, 70))
def test_repaired_windows_use_first_arrival_per_layer(rng, span, num_arrivals):
    rows = make_frame_rows(rng.choices(range(-10, 25), k=num_arrivals), rng)
    harness = RepairHarness(span)
    changes = [
        change
        for batch in split_into_micro_batches(rows, rng)
        for change in harness.blocks(batch)
    ]
    shuffled = split_into_micro_batches(rng.sample(changes, len(changes)), rng)
    widest_first = sorted(
        (pair for batch in shuffled for pair in harness.across(batch)),
        key=lambda pair: -pair[0],
    )
    current = {
        change.layer: change.images
        for change in [c for _, c in widest_first] + changes
        if change.revision
    }

    frames = [
        frame
        for _, frame in sorted({row["layer"]: row for row in reversed(rows)}.items())
    ]
    windows = [
        w
        for w in zip(frames, frames[1:], frames[2:])
        if len({frame["width"] for frame in w}) == 1
    ]
    expected = {
        window[-1]["layer"]: [frame["pixels"] for frame in window] for window in windows
    }
    assert {layer: images for layer, images in current.items() if images} == expected


def test_contiguous_layers_retain_only_boundary_images_in_state():
    harness = RepairHarness(span=64)
    for row in make_frame_rows(range(200), random.Random(0), odd_sizes=0):
        harness.across(harness.blocks([row]))
    retained_layers = {
        layer for frames in harness.states() for layer, *_, pixels in frames if pixels
    }
    assert retained_layers == {0, 1, 126, 127, 128, 129, 198, 199}


def test_boundary_state_size_is_bounded_for_sparse_layers():
    def max_state_size(num_layers):
        edge_rows = pd.DataFrame(
            {"print_id": "p", "tile_id": 0, "layer": range(0, num_layers, 16)}
        )
        routes = repair.compute_boundary_routes(edge_rows, [64, 1024, 16_384, 262_144])
        return max(pd.Series(blocks).value_counts().max() for _, blocks, _ in routes)

    assert max_state_size(2_000) == max_state_size(2_000_000) == 4 * 16
