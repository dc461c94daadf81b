"""Compact binary image encoding used for shuffles and streaming state."""

from collections.abc import Sequence

import numpy as np

from layerwatch.settings import Detection


def pack_pixels(values: np.ndarray) -> bytes:
    """Serialise pixels as little-endian uint16, or as int32 if any value is outside the camera's 16-bit range."""
    as_uint16 = values.astype("<u2")
    fits_16_bits = values.dtype.itemsize == 2 or (as_uint16 == values).all()
    return (as_uint16 if fits_16_bits else values.astype("<i4")).tobytes()


def unpack_pixels(packed: bytes, height: int, width: int) -> np.ndarray:
    """Return a height x width array view of packed pixels."""
    return np.frombuffer(
        packed, "<u2" if len(packed) == 2 * height * width else "<i4"
    ).reshape(height, width)


def unpack_stack(images: Sequence[bytes], height: int, width: int) -> np.ndarray:
    """Stack packed images of the same size into a layers x height x width array."""
    return np.array([unpack_pixels(image, height, width) for image in images])


def is_melt(values: np.ndarray, settings: Detection) -> np.ndarray:
    """Return a boolean mask of the values that are neither powder nor saturated."""
    return (values >= settings.empty_limit) & (values <= settings.saturation_limit)


def count_saturated(values: np.ndarray, settings: Detection) -> int:
    """Count the values above the saturation limit."""
    return int(np.count_nonzero(values > settings.saturation_limit))
