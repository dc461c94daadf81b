"""Reader and writer for the camera's image format: uncompressed, single-channel, unsigned 16-bit TIFF."""

import struct

import numpy as np

# Signatures, tag numbers and integer field types from the TIFF 6.0 specification.
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_PHOTOMETRIC = 262
_STRIP_OFFSETS = 273
_CHANNELS = 277
_STRIP_ROWS = 278
_STRIP_BYTES = 279
_SAMPLE_FORMAT = 339
_BYTE, _SHORT, _LONG = 1, 3, 4
_INTEGER_CODES = {_BYTE: "B", _SHORT: "H", _LONG: "I"}


def read_tiff(data: bytes) -> np.ndarray | None:
    """Decode a TIFF into a height x width array, or return None if it is unsupported, empty or truncated."""
    try:
        order = _BYTE_ORDERS[data[:4]]
        tags = _read_integer_tags(data, order)
        (height,), (width,) = tags[_HEIGHT], tags[_WIDTH]
        is_supported = all(
            tags.get(tag, (1,)) == (1,)
            for tag in (_COMPRESSION, _CHANNELS, _SAMPLE_FORMAT)
        )
        if not is_supported or tags[_BITS] != (16,) or height * width == 0:
            return None
        return np.frombuffer(
            _read_pixel_bytes(data, tags, height, width), order + "u2"
        ).reshape(height, width)
    except (LookupError, ValueError, struct.error):
        return None


def write_tiff(image: np.ndarray) -> bytes:
    """Encode an unsigned 16-bit image as a little-endian TIFF with a single strip directly after the header."""
    if image.min() < 0 or image.max() >= 2**16:
        raise ValueError("pixel values must fit into 16 bits")
    height, width = image.shape
    pixels = image.astype("<u2", copy=False).tobytes()
    entries = [
        (_WIDTH, _LONG, width),
        (_HEIGHT, _LONG, height),
        (_BITS, _SHORT, 16),
        (_COMPRESSION, _SHORT, 1),
        (_PHOTOMETRIC, _SHORT, 1),
        (_STRIP_OFFSETS, _LONG, 8),
        (_CHANNELS, _SHORT, 1),
        (_STRIP_ROWS, _LONG, height),
        (_STRIP_BYTES, _LONG, len(pixels)),
    ]
    fields = b"".join(
        struct.pack("<HHII", tag, field_type, 1, value)
        for tag, field_type, value in entries
    )
    ifd = struct.pack("<H", len(entries)) + fields + struct.pack("<I", 0)
    return b"II*\0" + struct.pack("<I", 8 + len(pixels)) + pixels + ifd


def _read_integer_tags(data: bytes, order: str) -> dict[int, tuple[int, ...]]:
    (ifd_offset,) = struct.unpack_from(order + "I", data, 4)
    (n_entries,) = struct.unpack_from(order + "H", data, ifd_offset)
    tags = {}
    for offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * n_entries, 12):
        tag, field_type, count, value_offset = struct.unpack_from(
            order + "HHII", data, offset
        )
        if field_type in _INTEGER_CODES:
            fmt = f"{order}{count}{_INTEGER_CODES[field_type]}"
            tags[tag] = struct.unpack_from(
                fmt, data, offset + 8 if struct.calcsize(fmt) <= 4 else value_offset
            )
    return tags


def _read_pixel_bytes(data: bytes, tags: dict, height: int, width: int) -> bytes:
    """Concatenate the strips, dropping any padding after each strip's last row."""
    strip_size = 2 * width * tags.get(_STRIP_ROWS, (height,))[0]
    offsets = tags[_STRIP_OFFSETS]
    sizes = tags.get(_STRIP_BYTES, (strip_size,) * len(offsets))
    strips = (
        data[offset : offset + min(size, strip_size)]
        for offset, size in zip(offsets, sizes, strict=True)
    )
    return b"".join(strips)[: 2 * height * width]
