"""Grey images from DICOM files: a small header parser that runs on Arrow batches.

A file is a mark behind 128 bytes, then elements: a tag (two 16-bit numbers),
often a two-letter type, a length and the value. Elements of group 2 come
first and name the coding of all others. Sequences nest further elements,
which belong to other images and are skipped.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.session import ship_package

# Codings of uncompressed files: (types are given, byte order).
CODINGS = {
    "1.2.840.10008.1.2": (False, "<"),
    "1.2.840.10008.1.2.1": (True, "<"),
    "1.2.840.10008.1.2.2": (True, ">"),
}
# Types whose length has four bytes behind two unused ones.
LONG_TYPES = {b"OB", b"OD", b"OF", b"OL", b"OV", b"OW", b"SQ", b"SV", b"UC", b"UN", b"UR", b"UT", b"UV"}
UNKNOWN_LENGTH = 0xFFFFFFFF
ITEM, SEQUENCE_END = (0xFFFE, 0xE000), (0xFFFE, 0xE0DD)
CODING, PATIENT = (0x0002, 0x0010), (0x0010, 0x0020)
SAMPLES, FRAMES, HEIGHT, WIDTH = (0x0028, 0x0002), (0x0028, 0x0008), (0x0028, 0x0010), (0x0028, 0x0011)
BITS, SIGNED, PIXELS = (0x0028, 0x0100), (0x0028, 0x0103), (0x7FE0, 0x0010)
WANTED = {CODING, PATIENT, SAMPLES, FRAMES, HEIGHT, WIDTH, BITS, SIGNED, PIXELS}
SCHEMA = "patient_id string, height int, width int, pixels array<float>, problem string"


class Image(NamedTuple):
    """What one file holds; without pixels, ``problem`` says why."""

    patient_id: str | None = None
    height: int | None = None
    width: int | None = None
    pixels: np.ndarray | None = None
    problem: str | None = None


def elements(content: bytes) -> tuple[dict[tuple[int, int], bytes], str]:
    """The values of the wanted elements outside sequences, and the byte order.

    Raises ValueError for compressed files, struct.error for those cut short.
    """
    found: dict[tuple[int, int], bytes] = {}
    typed, order, at, depth = True, "<", 132, 0
    while at < len(content) and PIXELS not in found:
        if CODING in found and content[at:at + 2] != b"\x02\x00" and depth == 0:
            coding = found[CODING].rstrip(b"\0 ").decode("ascii", "replace")
            if coding not in CODINGS:
                raise ValueError(f"compressed pixels: {coding}")
            typed, order = CODINGS[coding]
        tag = struct.unpack_from(f"{order}HH", content, at)
        kind = content[at + 4:at + 6] if typed and tag[0] != 0xFFFE else b""
        if kind and kind not in LONG_TYPES:
            size, = struct.unpack_from(f"{order}H", content, at + 6)
            at += 8
        else:
            size, = struct.unpack_from(f"{order}I", content, at + (8 if kind else 4))
            at += 12 if kind else 8
        if tag == SEQUENCE_END:
            depth -= 1
        elif size == UNKNOWN_LENGTH:
            if tag == PIXELS:
                raise ValueError("compressed pixels")
            depth += tag != ITEM
        else:
            if tag in WANTED and depth == 0:
                found[tag] = content[at:at + size]
            at += size
    return found, order


def read_image(content: bytes | None) -> Image:
    """The stored pixel values of a file with one grey image, row by row."""
    if not content:
        return Image(problem="empty file")
    if content[128:132] != b"DICM":
        return Image(problem="no DICOM file")
    try:
        found, order = elements(content)
    except ValueError as problem:
        return Image(problem=str(problem))
    except struct.error:
        return Image(problem="file cut short")
    patient = found.get(PATIENT, b"").decode("utf-8", "replace").strip("\0 ") or None
    if PIXELS not in found:
        return Image(patient, problem="no pixels")
    try:
        number = lambda tag, default: struct.unpack(f"{order}H", found[tag])[0] if tag in found else default
        height, width, bits, signed = (number(tag, 0) for tag in (HEIGHT, WIDTH, BITS, SIGNED))
        single = number(SAMPLES, 1) == 1 and int(found.get(FRAMES, b"1").strip(b"\0 ") or 1) == 1
    except (struct.error, ValueError):
        return Image(patient, problem="unreadable header")
    if not single or bits not in (8, 16, 32):
        return Image(patient, height, width, problem="not one grey image")
    size = height * width * bits // 8
    if len(found[PIXELS]) < size:
        return Image(patient, height, width, problem="file cut short")
    pixels = np.frombuffer(found[PIXELS], f"{order}{'i' if signed else 'u'}{bits // 8}", height * width)
    return Image(patient, height, width, pixels.astype(np.float32))


def decode_images(files: DataFrame, content: str = "content") -> DataFrame:
    """``files`` with the columns of ``SCHEMA`` in place of the bytes in ``content``.

    Every file keeps its row. Where it holds no uncompressed grey image, the
    pixels are null and ``problem`` names the reason.
    """
    ship_package(files.sparkSession)

    @F.arrow_udf(f"struct<{SCHEMA.replace(' ', ':').replace(',:', ', ')}>")
    def decoded(contents: pa.Array) -> pa.Array:
        images = list(zip(*(read_image(c.as_py()) for c in contents)))
        kinds = pa.string(), pa.int32(), pa.int32(), pa.list_(pa.float32()), pa.string()
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(images, kinds)], list(Image._fields))

    kept = [F.col(f"`{c}`") for c in files.columns if c != content and c not in Image._fields]
    return files.select(*kept, decoded(F.col(f"`{content}`")).alias("_image")).select(*kept, "_image.*")


def read_dicom_files(spark: SparkSession, pattern: str) -> DataFrame:
    """(file_path, patient_id, height, width, pixels, problem) of every matching file that is not empty."""
    files = spark.read.format("binaryFile").load(pattern)
    return decode_images(files.select(F.col("path").alias("file_path"), "content"))
