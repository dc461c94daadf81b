"""Independent reference codecs for MessagePack and TIFF, covering the encoding variants that producers may use."""

import io
import struct


def pack(value, rng):
    """Encode a value as MessagePack in a random valid format. A tuple of pairs becomes a map that allows duplicate keys."""

    def encode_header(size, fix_marker, fix_limit, markers):
        encodings = [bytes([fix_marker + size])] if size < fix_limit else []
        encodings += [
            bytes([marker]) + size.to_bytes(width, "big")
            for marker, width in markers
            if size < 256**width
        ]
        return rng.choice(encodings)

    if value is None or isinstance(value, bool):
        return {None: b"\xc0", False: b"\xc2", True: b"\xc3"}[value]
    if isinstance(value, float):
        return rng.choice(
            [struct.pack(">Bf", 0xCA, value), struct.pack(">Bd", 0xCB, value)]
        )
    if isinstance(value, int):
        encodings = [struct.pack("b", value)] if -32 <= value < 128 else []
        for power, width in enumerate((1, 2, 4, 8)):
            if 0 <= value < 256**width:
                encodings.append(bytes([0xCC + power]) + value.to_bytes(width, "big"))
            if -(256**width) <= 2 * value < 256**width:
                encodings.append(
                    bytes([0xD0 + power]) + value.to_bytes(width, "big", signed=True)
                )
        return rng.choice(encodings)
    if isinstance(value, str):
        data = value.encode(errors="surrogateescape")
        return (
            encode_header(len(data), 0xA0, 32, [(0xD9, 1), (0xDA, 2), (0xDB, 4)]) + data
        )
    if isinstance(value, bytearray):
        return (
            bytes([0xC7, len(value), 5]) + value
            if len(value) != 4
            else b"\xd6\x05" + value
        )
    if isinstance(value, bytes):
        return (
            encode_header(len(value), 0, 0, [(0xC4, 1), (0xC5, 2), (0xC6, 4)]) + value
        )
    if isinstance(value, list):
        return encode_header(len(value), 0x90, 16, [(0xDC, 2), (0xDD, 4)]) + b"".join(
            pack(item, rng) for item in value
        )
    pairs = list(value.items() if isinstance(value, dict) else value)
    return encode_header(len(pairs), 0x80, 16, [(0xDE, 2), (0xDF, 4)]) + b"".join(
        pack(k, rng) + pack(v, rng) for k, v in pairs
    )


def unpack(payload):
    """Decode exactly one MessagePack value or raise ValueError. Maps keep only their string keys."""
    stream = io.BytesIO(payload)

    def read_bytes(size):
        if len(data := stream.read(size)) != size:
            raise ValueError("cut short")
        return data

    def read_int(width, signed=False):
        return int.from_bytes(read_bytes(width), "big", signed=signed)

    def read_str(size):
        data = read_bytes(size)
        return (
            data.decode()
            if data.decode(errors="ignore").encode() == data
            else bytearray(data)
        )

    def read_map(size):
        return {
            key: item
            for key, item in ((read_value(), read_value()) for _ in range(size))
            if isinstance(key, str)
        }

    def read_value():
        marker = read_int(1)
        for first_marker, last_marker, decode in [
            (0x00, 0x7F, lambda n: n),
            (0x80, 0x8F, read_map),
            (0x90, 0x9F, lambda n: [read_value() for _ in range(n)]),
            (0xA0, 0xBF, read_str),
            (0xC0, 0xC0, lambda n: None),
            (0xC2, 0xC3, bool),
            (0xC4, 0xC6, lambda n: read_bytes(read_int(2**n))),
            (0xC7, 0xC9, lambda n: bytearray(read_bytes(read_int(2**n) + 1))),
            (
                0xCA,
                0xCB,
                lambda n: struct.unpack(">" + "fd"[n], read_bytes(4 + 4 * n))[0],
            ),
            (0xCC, 0xCF, lambda n: read_int(2**n)),
            (0xD0, 0xD3, lambda n: read_int(2**n, signed=True)),
            (0xD4, 0xD8, lambda n: bytearray(read_bytes(2**n + 1))),
            (0xD9, 0xDB, lambda n: read_str(read_int(2**n))),
            (0xDC, 0xDD, lambda n: [read_value() for _ in range(read_int(2 + 2 * n))]),
            (0xDE, 0xDF, lambda n: read_map(read_int(2 + 2 * n))),
            (0xE0, 0xFF, lambda n: n - 32),
        ]:
            if first_marker <= marker <= last_marker:
                return decode(marker - first_marker)
        raise ValueError("unused marker")

    result = read_value()
    if stream.read():
        raise ValueError("trailing bytes")
    return result


def write_tiff(image, order="<", strip_rows=None, directory_first=True, overrides=None):
    """Encode a list of pixel rows as a TIFF. ``overrides`` maps tag numbers to replacement values."""
    height, width = len(image), len(image[0])
    strip_rows = strip_rows or height
    strips = [
        b"".join(
            struct.pack(f"{order}{width}H", *row)
            for row in image[start : start + strip_rows]
        )
        for start in range(0, height, strip_rows)
    ]
    tags = {
        256: [width],
        257: [height],
        258: [16],
        259: [1],
        277: [1],
        278: [strip_rows],
        273: [0] * len(strips),
    }
    tags |= {279: [len(strip) for strip in strips], **(overrides or {})}
    table_size = 6 + 12 * len(tags)
    directory_size = table_size + sum(
        4 * len(values) for values in tags.values() if len(values) > 1
    )
    pixels = b"".join(strips)
    pixels_offset, directory_offset = (
        (8 + directory_size, 8) if directory_first else (8, 8 + len(pixels))
    )
    tags[273] = [
        pixels_offset + 2 * width * strip_rows * index for index in range(len(strips))
    ]

    table = struct.pack(order + "H", len(tags))
    overflow = b""
    for tag, values in sorted(tags.items()):
        if len(values) > 1:
            table += struct.pack(
                order + "HHII",
                tag,
                4,
                len(values),
                directory_offset + table_size + len(overflow),
            )
            overflow += struct.pack(f"{order}{len(values)}I", *values)
        elif values[0] < 2**16:
            table += struct.pack(order + "HHIHH", tag, 3, 1, values[0], 0)
        else:
            table += struct.pack(order + "HHII", tag, 4, 1, values[0])
    directory = table + bytes(4) + overflow
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        order + "HI", 42, directory_offset
    )
    return header + (directory + pixels if directory_first else pixels + directory)


def read_tiff(data):
    """Decode a TIFF into a list of pixel rows, or return None if it is malformed or unsupported."""
    byte_order = {b"II": "little", b"MM": "big"}.get(data[:2])

    def read_uint(offset, width):
        if offset + width > len(data):
            raise LookupError
        return int.from_bytes(data[offset : offset + width], byte_order)

    try:
        if not byte_order or read_uint(2, 2) != 42:
            return None
        tags = {259: [1], 277: [1], 339: [1]}
        directory_offset = read_uint(4, 4)
        for offset in range(
            directory_offset + 2,
            directory_offset + 2 + 12 * read_uint(directory_offset, 2),
            12,
        ):
            size, count = {3: 2, 4: 4}[read_uint(offset + 2, 2)], read_uint(
                offset + 4, 4
            )
            start = read_uint(offset + 8, 4)
            start = offset + 8 if size * count <= 4 else start
            tags[read_uint(offset, 2)] = [
                read_uint(start + size * index, size) for index in range(count)
            ]
        if [tags[tag] for tag in (258, 259, 277, 339)] != [[16], [1], [1], [1]]:
            return None
        (width,), (height,) = tags[256], tags[257]
        pixels = [
            read_uint(offset, 2)
            for start, size in zip(tags[273], tags[279])
            for offset in range(start, start + size, 2)
        ]
    except (LookupError, ValueError):
        return None
    if not 0 < height * width <= len(pixels):
        return None
    return [pixels[row * width : (row + 1) * width] for row in range(height)]
