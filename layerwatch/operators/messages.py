"""Decoding and encoding of the binary tile feed. Corrupt payloads never fail a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.functions.rasters import validation_error
from layerwatch.kernels.envelope import InvalidEnvelopeError, pack, unpack_tile
from layerwatch.kernels.pixels import count_saturated, is_melt, pack_pixels
from layerwatch.kernels.tiff import read_tiff, write_tiff
from layerwatch.operators.arrow import append_columns, iter_records
from layerwatch.operators.frames import raster_views
from layerwatch.settings import Detection

BAD_IMAGE = "bad_image"

_ID_SCHEMA = "print_id string, batch_id bigint, tile_id bigint, layer int"
_NULL_IDS = (None, None, None, None)

# Optional columns that decode_tiles can derive from a readable image: name -> (DDL type, extractor function).
_IMAGE_COLUMNS = {
    "pixels": ("binary", lambda image, _: pack_pixels(image)),
    "raster": ("array<int>", lambda image, _: image.ravel().astype(np.int32)),
    "saturated": ("int", count_saturated),
}


def is_well_formed() -> Column:
    """Return whether a decoded message had a valid envelope, regardless of whether its image is readable."""
    return F.col("print_id").isNotNull()


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with its four ids and ``tif``, which are all null if the envelope is invalid."""

    def decode_batch(batch: pa.RecordBatch) -> Sequence:
        envelopes = [_open(payload) for (payload,) in iter_records(batch, "payload")]
        return list(zip(*((*ids, tif) for ids, tif, _ in envelopes)))

    return append_columns(
        messages, decode_batch, f"{_ID_SCHEMA}, tif binary", drop=["payload"]
    )


def decode_tiles(
    messages: DataFrame, *image_columns: str, settings: Detection = Detection()
) -> DataFrame:
    """Decode the envelope and image in one pass.

    Adds the four ids, ``height`` and ``width`` (0 without a readable image), ``fault`` (null, ``empty``,
    ``malformed``, ``bad_field`` or ``bad_image``) and the requested image columns: packed ``pixels``, the ``raster``
    array or the ``saturated`` count. ``payload`` is retained only in rows with a non-null ``fault``.
    """
    extractors = [_IMAGE_COLUMNS[name][1] for name in image_columns]

    def decode_payload(payload: bytes | None) -> tuple:
        ids, tif, error = _open(payload)
        image = None if error else read_tiff(tif)
        if image is None:
            return *ids, 0, 0, error or BAD_IMAGE, payload, *(None for _ in extractors)
        return (
            *ids,
            *image.shape,
            None,
            None,
            *(extract(image, settings) for extract in extractors),
        )

    def decode_batch(batch: pa.RecordBatch) -> Sequence:
        return list(
            zip(
                *(
                    decode_payload(payload)
                    for (payload,) in iter_records(batch, "payload")
                )
            )
        )

    ddl_parts = [_ID_SCHEMA, "height int, width int, fault string, payload binary"]
    ddl_parts += [f"{name} {_IMAGE_COLUMNS[name][0]}" for name in image_columns]
    return append_columns(
        messages, decode_batch, ", ".join(ddl_parts), drop=["payload"]
    )


def mask_images(messages: DataFrame, settings: Detection = Detection()) -> DataFrame:
    """Zero powder and saturated pixels in each well-formed message's ``tif``; unreadable images are left unchanged."""

    def mask_payload(payload: bytes | None) -> tuple:
        ids, tif, error = _open(payload)
        image = None if error else read_tiff(tif)
        if image is None:
            return *ids, False, None, None, tif
        masked = image * is_melt(image, settings)
        return (
            *ids,
            True,
            count_saturated(image, settings),
            int(masked.sum()),
            write_tiff(masked),
        )

    def mask_batch(batch: pa.RecordBatch) -> Sequence:
        return list(
            zip(
                *(
                    mask_payload(payload)
                    for (payload,) in iter_records(batch, "payload")
                )
            )
        )

    ddl = f"{_ID_SCHEMA}, readable boolean, saturated_count int, masked_sum bigint, tif binary"
    return append_columns(messages, mask_batch, ddl, drop=["payload"]).filter(
        is_well_formed()
    )


def unencodable_reason() -> Column:
    """Return the reason an archive row cannot be encoded losslessly, or null if it can.

    The reason is the row's validation error, ``wide_id`` or ``wide_pixel``.
    """
    ids_in_range = F.col("batch_id").between(-(2**31), 2**31 - 1) & F.col(
        "tile_id"
    ).between(-(2**31), 2**31 - 1)
    pixels_in_range = (F.array_min("raster") >= 0) & (F.array_max("raster") < 2**16)
    return F.coalesce(
        validation_error(),
        F.when(~ids_in_range, "wide_id").when(~pixels_in_range, "wide_pixel"),
    )


def encode_tiles(tiles: DataFrame) -> DataFrame:
    """Replace ``raster`` with a ``payload`` in the camera's wire format. All rows must be encodable."""

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        ids = batch.select(["print_id", "batch_id", "tile_id", "layer"]).to_pylist()
        images = map(
            np.reshape, raster_views(batch), iter_records(batch, "height", "width")
        )
        return [
            [
                pack({**fields, "tif": write_tiff(image)})
                for fields, image in zip(ids, images)
            ]
        ]

    return append_columns(tiles, encode_batch, "payload binary", drop=["raster"])


def with_payload(df: DataFrame, content: Column) -> DataFrame:
    """Add ``payload`` by serialising ``content``, a struct without nulls, as a MessagePack map."""

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        return [[pack(fields) for (fields,) in iter_records(batch, "_content")]]

    return append_columns(
        df.withColumn("_content", content),
        encode_batch,
        "payload binary",
        drop=["_content"],
    )


def _open(payload: bytes | None) -> tuple[Sequence, bytes | None, str | None]:
    """Parse a payload into ``(ids, tif, error)``; an invalid envelope gives null ids and no image bytes."""
    try:
        *ids, tif = unpack_tile(payload)
    except InvalidEnvelopeError as exc:
        return _NULL_IDS, None, str(exc)
    return ids, tif, None
