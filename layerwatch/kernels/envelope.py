"""MessagePack decoding of tile messages and encoding of baseline results."""

import struct

# Markers from the MessagePack specification. These are followed by a big-endian value, length or element count.
_LENGTH_PREFIXED_TYPES = {
    0xC4: ("bin", ">B"),
    0xC5: ("bin", ">H"),
    0xC6: ("bin", ">I"),
    0xC7: ("ext", ">B"),
    0xC8: ("ext", ">H"),
    0xC9: ("ext", ">I"),
    0xCC: ("int", ">B"),
    0xCD: ("int", ">H"),
    0xCE: ("int", ">I"),
    0xCF: ("int", ">Q"),
    0xD0: ("int", ">b"),
    0xD1: ("int", ">h"),
    0xD2: ("int", ">i"),
    0xD3: ("int", ">q"),
    0xD9: ("str", ">B"),
    0xDA: ("str", ">H"),
    0xDB: ("str", ">I"),
    0xDC: ("array", ">H"),
    0xDD: ("array", ">I"),
    0xDE: ("map", ">H"),
    0xDF: ("map", ">I"),
}
# These markers (nil, booleans, floats and fixext) are followed by a fixed number of bytes.
_FIXED_PAYLOAD_SIZES = {
    0xC0: 0,
    0xC2: 0,
    0xC3: 0,
    0xCA: 4,
    0xCB: 8,
    0xD4: 2,
    0xD5: 3,
    0xD6: 5,
    0xD7: 9,
    0xD8: 17,
}

# The fields of a tile message and their types.
_TILE_FIELDS = {
    b"print_id": "str",
    b"batch_id": "int",
    b"tile_id": "int",
    b"layer": "int",
    b"tif": "bin",
}


class InvalidEnvelopeError(ValueError):
    """Raised when a payload is not a valid tile. The message is the reason code: empty, malformed or bad_field."""


def unpack_tile(payload: bytes | None) -> tuple[str, int, int, int, bytes]:
    """Return a message's print_id, batch_id, tile_id, layer and tif. For duplicate keys, the last value is used."""
    if not payload:
        raise InvalidEnvelopeError("empty")
    try:
        entries = _read_top_level_entries(payload)
    except (LookupError, struct.error):
        raise InvalidEnvelopeError("malformed") from None

    fields = [entries.get(("str", name), (None, None)) for name in _TILE_FIELDS]
    if [kind for kind, _ in fields] != list(_TILE_FIELDS.values()):
        raise InvalidEnvelopeError("bad_field")
    print_id, *int_values, tif = (value for _, value in fields)
    if not all(-(2**31) <= number < 2**31 for number in int_values):
        raise InvalidEnvelopeError("bad_field")
    try:
        return print_id.decode(), *int_values, tif
    except UnicodeDecodeError:
        raise InvalidEnvelopeError("bad_field") from None


def pack(value: dict | list | str | bytes | float | int) -> bytes:
    """Serialise a value to MessagePack, always using the widest format for its type."""
    if isinstance(value, dict):
        return struct.pack(">BI", 0xDF, len(value)) + b"".join(
            pack(key) + pack(item) for key, item in value.items()
        )
    if isinstance(value, list):
        return struct.pack(">BI", 0xDD, len(value)) + b"".join(map(pack, value))
    if isinstance(value, (str, bytes)):
        marker, data = (
            (0xDB, value.encode()) if isinstance(value, str) else (0xC6, value)
        )
        return struct.pack(">BI", marker, len(data)) + data
    return (
        struct.pack(">Bd", 0xCB, value)
        if isinstance(value, float)
        else struct.pack(">Bq", 0xD3, value)
    )


def _read_top_level_entries(data: bytes) -> dict:
    (kind, size), offset = _token(data, 0)
    if kind != "map":
        raise InvalidEnvelopeError("malformed")
    entries = {}
    for _ in range(size):
        key, offset = _read_value(data, offset)
        entries[key], offset = _read_value(data, offset)
    if offset != len(data):
        raise InvalidEnvelopeError("malformed")
    return entries


def _read_value(data: bytes, offset: int) -> tuple[tuple, int]:
    """Return a value's first token and the offset after the value, skipping nested elements at any depth."""
    first_token, remaining = None, 1
    while remaining:
        (kind, content), offset = _token(data, offset)
        first_token = first_token or (kind, content)
        remaining += (
            2 * content if kind == "map" else content if kind == "array" else 0
        ) - 1
    return first_token, offset


def _token(data: bytes, offset: int) -> tuple[tuple, int]:
    """Read one token and return ``((kind, content), next_offset)``. Content is an integer, element count or bytes."""
    marker, offset = data[offset], offset + 1
    if marker < 0x80 or marker >= 0xE0:
        kind = "int"
        number = marker if marker < 0x80 else marker - 0x100
    elif marker < 0xA0:
        kind = "map" if marker < 0x90 else "array"
        number = marker & 0x0F
    elif marker < 0xC0:
        kind, number = "str", marker & 0x1F
    elif marker in _FIXED_PAYLOAD_SIZES:
        kind = "other"
        number = _FIXED_PAYLOAD_SIZES[marker]
    else:
        kind, fmt = _LENGTH_PREFIXED_TYPES[marker]
        (number,) = struct.unpack_from(fmt, data, offset)
        offset += struct.calcsize(fmt) + (kind == "ext")
    if kind in ("int", "map", "array"):
        return (kind, number), offset
    return (kind, data[offset : offset + number]), offset + number
