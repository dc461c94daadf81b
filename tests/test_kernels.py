"""Compare the array kernels with their reference implementations. These tests need no Spark session."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layerwatch.kernels import density, envelope, stencil, tiff
from layerwatch.kernels.pixels import pack_pixels, unpack_pixels
from layerwatch.settings import Detection
from tests.support import made_up, naive, wire

seeded_rngs = st.integers().map(random.Random)
side_lengths = st.integers(1, 8)
temperatures = st.sampled_from(
    [0, 4999, 5000, 5001, 30000, 64999, 65000, 65001, 65535]
) | st.integers(0, 65535)
point_groups = st.lists(
    st.lists(st.tuples(st.integers(-30, 30), st.integers(0, 70)), max_size=40),
    max_size=4,
)
radii = st.sampled_from([1, 1.5, 5, 10, 20, 30])


@st.composite
def stacks(draw):
    height = draw(side_lengths)
    width = draw(side_lengths)
    values = draw(
        st.lists(temperatures, min_size=3 * height * width, max_size=3 * height * width)
    )
    return np.array(values, np.uint16).reshape(3, height, width)


def deviations_to_dict(deviations):
    return {
        coords: value
        for coords, value in np.ndenumerate(deviations)
        if not np.isnan(value)
    }


def flatten(groups):
    group_ids = np.repeat(np.arange(len(groups)), [len(points) for points in groups])
    x, y = (
        np.array([point for points in groups for point in points], np.int32)
        .reshape(-1, 2)
        .T
    )
    return group_ids, x, y


def find_cluster_roots(points, radius=20, min_points=5, band_size=1):
    group_ids, x, y = flatten([points])
    return (
        density.NeighbourGrid(
            group_ids, x // band_size, y, density.disc_half_chords(radius, band_size)
        )
        .clusters(min_points)[0]
        .tolist()
    )


@given(stacks(), st.sampled_from([60000, 65000]))
def test_masked_deviations_are_exact(stack, saturation_limit):
    expected = naive.compute_masked_deviations(stack.tolist(), saturation_limit)
    actual = stencil.masked_deviations(
        stack, Detection(saturation_limit=saturation_limit)
    )
    assert deviations_to_dict(actual) == {
        coords: float(value) for coords, value in expected.items()
    }


@given(stacks())
def test_padded_deviations_are_exact(stack):
    expected = naive.compute_padded_deviations(stack.tolist())
    actual = stencil.padded_deviations(stack, Detection())
    assert deviations_to_dict(actual) == {
        coords: float(value) for coords, value in expected.items()
    }


def test_interior_pixel_has_19_near_and_40_outer_cells():
    stack = np.full((3, 9, 9), 10000, np.uint16)
    stack[2, 4, 4] += 19 * 40
    deviations = stencil.masked_deviations(stack, Detection())
    assert (deviations[4, 4], deviations[2, 2], deviations[0, 0]) == (40, 19, 0)


def test_single_pixel_has_no_outer_cells():
    assert np.isnan(
        stencil.masked_deviations(np.full((3, 1, 1), 30000, np.uint16), Detection())
    ).all()


@given(point_groups, radii, st.integers(1, 6))
def test_clusters_match_reference_dbscan(groups, radius, min_points):
    grid = density.NeighbourGrid(*flatten(groups), density.disc_half_chords(radius))
    roots, core_flags, neighbour_counts = [], [], []
    for points in groups:
        labels, is_core = naive.dbscan(points, radius, min_points)
        root_by_label = {
            label: len(core_flags) + index
            for index, label in reversed(list(enumerate(labels)))
            if is_core[index]
        }
        roots += [root_by_label.get(label, density.NOISE) for label in labels]
        core_flags += is_core
        neighbour_counts += map(len, naive.find_neighbours(points, radius))
    assert [actual.tolist() for actual in grid.clusters(min_points)] == [
        roots,
        core_flags,
    ]
    assert grid.neighbours().tolist() == neighbour_counts


def test_shared_border_point_is_assigned_to_first_discovered_cluster():
    left = [(0, 0)] * 4 + [(0, 1)]
    right = [(0, 42)] * 4 + [(0, 41)]
    border = [(0, 21)]
    assert find_cluster_roots(left + right + border)[-1] == 0
    assert find_cluster_roots(border + right + left)[0] == 1


def test_long_winding_chain_forms_one_cluster():
    rows = [
        [(40 * i, y) for y in range(0, 500, 20)] + [(40 * i + 20, 480 * (i % 2))]
        for i in range(60)
    ]
    points = [point for row in rows for point in row]
    random.Random(0).shuffle(points)
    assert set(find_cluster_roots(points, min_points=2)) == {0}


def test_all_outlier_tile_forms_one_cluster():
    assert set(find_cluster_roots(list(np.ndindex(500, 500)))) == {0}


@given(point_groups)
def test_core_radii_equal_distance_to_fourth_nearest_neighbour(groups):
    groups = [points for points in groups if len(points) >= 5]
    expected = [
        sorted((x - u) ** 2 + (y - v) ** 2 for u, v in points)[4]
        for points in groups
        for x, y in sorted(points)
    ]
    assert density.squared_core_radii(*flatten(groups), 5).tolist() == expected


@given(
    seeded_rngs,
    side_lengths,
    side_lengths,
    st.sampled_from("<>"),
    st.integers(1, 9),
    st.booleans(),
)
def test_all_tiff_layouts_round_trip(
    rng, height, width, byte_order, rows_per_strip, directory_first
):
    image = made_up.image(rng, height, width)
    decoded = tiff.read_tiff(
        wire.write_tiff(image, byte_order, rows_per_strip, directory_first)
    )
    assert decoded.tolist() == image
    assert wire.read_tiff(tiff.write_tiff(decoded)) == image
    assert unpack_pixels(pack_pixels(decoded), height, width).tolist() == image


def test_truncated_tiff_is_unreadable():
    data = wire.write_tiff([[1, 2], [3, 4]], strip_rows=1)
    assert all(tiff.read_tiff(data[:length]) is None for length in range(len(data)))


@settings(max_examples=1500)
@given(seeded_rngs)
def test_corrupted_message_handling_matches_reference_decoder(rng):
    # Both the message and its corruption are synthetic.
    fields = {
        "print_id": "Düse",
        "batch_id": -40,
        "tile_id": 3,
        "layer": 70000,
        "tif": wire.write_tiff([[7]]),
        1: [{}],
    }
    payload = bytearray(wire.pack(fields, rng))
    for _ in range(rng.randrange(3)):
        payload[rng.randrange(len(payload))] = rng.randrange(256)
    expected = naive.decode_message(bytes(payload))
    if "tif" in expected:
        assert envelope.unpack_tile(bytes(payload)) == tuple(
            expected[name] for name in naive.FIELD_TYPES
        )
        image = tiff.read_tiff(expected["tif"])
        assert image is None or image.shape == (1, 1)
    else:
        with pytest.raises(envelope.InvalidEnvelopeError, match=expected["fault"]):
            envelope.unpack_tile(bytes(payload))


def test_deeply_nested_unknown_field_is_ignored():
    fields = {
        "print_id": "p",
        "batch_id": 1,
        "tile_id": 2,
        "layer": 3,
        "tif": b"",
        "deep": None,
    }
    payload = wire.pack(fields, random.Random(0))[:-1] + b"\x91" * 100_000 + b"\xc0"
    assert envelope.unpack_tile(payload) == ("p", 1, 2, 3, b"")


def test_packed_values_round_trip():
    value = {
        "name": "叶轮",
        "items": [{"x": 1.5, "count": -7}],
        "none": [],
        "data": b"\0\xff",
    }
    assert wire.unpack(envelope.pack(value)) == value
