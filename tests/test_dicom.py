"""Image files: a round trip through files that the test writes, and damaged ones."""

import struct

import numpy as np
import pytest
from quiver.sources import dicom


def element(group, number, kind, value, order="<", typed=True, size=None):
    value += b"\0" * (len(value) % 2)
    size = len(value) if size is None else size
    head = struct.pack(f"{order}HH", group, number)
    if not typed:
        return head + struct.pack(f"{order}I", size) + value
    if kind.encode() in dicom.LONG_TYPES:
        return head + kind.encode() + b"\0\0" + struct.pack(f"{order}I", size) + value
    return head + kind.encode() + struct.pack(f"{order}H", size) + value


def image_file(pixels, patient="P-1", coding="1.2.840.10008.1.2.1", nested=False, frames=None):
    typed, order = dicom.CODINGS.get(coding, (True, "<"))
    number = lambda n: struct.pack(f"{order}H", n)
    part = lambda *a, **k: element(*a, order=order, typed=typed, **k)
    out = b"\0" * 128 + b"DICM" + element(2, 0x10, "UI", coding.encode())
    if nested:
        inner = part(0x10, 0x20, "LO", b"other") + part(0x28, 0x10, "US", number(2))
        item = struct.pack(f"{order}HHI", 0xFFFE, 0xE000, dicom.UNKNOWN_LENGTH if nested == "open" else len(inner)) + inner
        if nested == "open":
            item += struct.pack(f"{order}HHI", 0xFFFE, 0xE00D, 0) + struct.pack(f"{order}HHI", 0xFFFE, 0xE0DD, 0)
        out += part(8, 0x1140, "SQ", item, size=dicom.UNKNOWN_LENGTH if nested == "open" else None)
    out += part(0x10, 0x20, "LO", patient.encode()) if patient else b""
    out += part(0x28, 8, "IS", frames) if frames else b""
    for number_, value in ((0x10, pixels.shape[0]), (0x11, pixels.shape[1]), (0x100, 8 * pixels.itemsize), (0x103, int(pixels.dtype.kind == "i"))):
        out += part(0x28, number_, "US", number(value))
    return out + part(0x7FE0, 0x10, "OW", pixels.astype(pixels.dtype.newbyteorder(order)).tobytes())


@pytest.mark.parametrize("coding", dicom.CODINGS)
@pytest.mark.parametrize("nested", [False, True, "open"])
@pytest.mark.parametrize("kind", ["i2", "u2", "u1"])
def test_pixels_and_patients_survive(coding, nested, kind):
    pixels = np.random.default_rng(1).integers(-900 if kind == "i2" else 0, 200, (5, 7)).astype(kind)
    image = dicom.read_image(image_file(pixels, "P-12", coding, nested))
    assert (image.patient_id, image.height, image.width, image.problem) == ("P-12", 5, 7, None)
    assert (image.pixels == pixels.ravel()).all()


def test_other_files_are_refused_by_name():
    pixels = np.ones((4, 4), np.int16)
    good = image_file(pixels)
    assert dicom.read_image(image_file(pixels, coding="1.2.840.10008.1.2.4.50")).problem == "compressed pixels: 1.2.840.10008.1.2.4.50"
    assert dicom.read_image(b"").problem == dicom.read_image(None).problem == "empty file"
    assert dicom.read_image(b"id,cancer\n" * 50).problem == "no DICOM file"
    assert dicom.read_image(image_file(pixels, frames=b"2")).problem == "not one grey image"
    assert dicom.read_image(image_file(pixels, patient=None)).patient_id is None
    for end in range(len(good) - 1, 131, -1):
        image = dicom.read_image(good[:end])
        assert image.pixels is None and image.problem
