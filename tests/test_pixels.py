"""Pixel arithmetic: bicubic weights, each augmentation, PNG passes and JPEG folders."""

from __future__ import annotations

import time

import numpy as np
import pytest
from foldwise.functions.png import read_png
from foldwise.sources.image_folder import decode_image_folder, list_image_folder
from tests.pngs import encode_png

RNG = np.random.default_rng(8)
IMAGE = RNG.integers(0, 256, size=(20, 20, 3))
GREY = IMAGE @ np.array([0.299, 0.587, 0.114])


def _shifted(axis):
    out = np.zeros_like(IMAGE)
    if axis:
        out[:, :-1] = IMAGE[:, 1:]
    else:
        out[:-1] = IMAGE[1:]
    return out


def _sheared(along_x):
    out = np.zeros_like(IMAGE)
    for y in range(20):
        for x in range(20):
            sx, sy = (x + 0.3 * (y - 9.5), y) if along_x else (x, y + 0.3 * (x - 9.5))
            if 0 <= round(sx) < 20 and 0 <= round(sy) < 20:
                out[y, x] = IMAGE[round(sy), round(sx)]
    return out


def _smoothed():
    pad = np.pad(IMAGE, ((1, 1), (1, 1), (0, 0)), mode="edge")
    return np.array([[pad[y:y + 3, x:x + 3].mean(axis=(0, 1)) for x in range(20)] for y in range(20)])


def _equalized():
    return np.stack([(IMAGE[:, :, c, None, None] >= IMAGE[None, None, :, :, c]).mean(axis=(2, 3)) * 255
                     for c in range(3)], axis=2)


LOW, HIGH = IMAGE.min(axis=(0, 1)), IMAGE.max(axis=(0, 1))
NONE = -1 / 0.9  # the level at which blending leaves nothing of the image
CASES = {
    "identity": (1, IMAGE), "translate_x": (1 / 9, _shifted(1)), "translate_y": (1 / 9, _shifted(0)),
    "shear_x": (1, _sheared(True)), "shear_y": (1, _sheared(False)), "rotate": (3, np.rot90(IMAGE)),
    "brightness": (1, np.minimum(IMAGE * 1.9, 255)),
    "color": (NONE, np.repeat(GREY[:, :, None], 3, axis=2)),
    "contrast": (NONE, np.full(IMAGE.shape, GREY.mean())), "sharpness": (NONE, _smoothed()),
    "posterize": (1, IMAGE // 16 * 16), "solarize": (0.5, np.where(IMAGE >= 128, 255 - IMAGE, IMAGE)),
    "autocontrast": (0, (IMAGE - LOW) * 255 / (HIGH - LOW)), "equalize": (0, _equalized()),
}


@pytest.mark.parametrize("shape", [(1, 1), (3, 2), (9, 13), (16, 16)])
def test_interlaced_png(shape):
    image = RNG.integers(0, 256, size=(*shape, 3), dtype=np.uint8)
    height, width, _, rgb = read_png(encode_png(image, 2, (4, 3, 1), interlaced=True))
    assert (height, width) == shape and np.array_equal(rgb, image)


def test_large_png_decodes_quickly():
    image = RNG.integers(0, 256, size=(256, 256, 3), dtype=np.uint8)
    data = encode_png(image, 2, (4,))
    start = time.process_time()
    assert np.array_equal(read_png(data)[3], image)
    assert time.process_time() - start < 0.5


def test_jpeg_folder(spark, tmp_out):
    jvm = spark.sparkContext._jvm
    picture = jvm.java.awt.image.BufferedImage(8, 6, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
    for x in range(8):
        for y in range(6):
            picture.setRGB(x, y, 0xC81E0A)
    jvm.java.io.File(f"{tmp_out}/pie").mkdirs()
    jvm.javax.imageio.ImageIO.write(picture, "jpg", jvm.java.io.File(f"{tmp_out}/pie/1.jpg"))
    row, = decode_image_folder(spark, tmp_out).collect()
    assert (row.height, row.width) == (6, 8) and row.path.endswith("/pie/1.jpg")
    assert np.abs(np.array(row.pixels).reshape(-1, 3) - [0xC8, 0x1E, 0x0A]).max() < 6
    file, = list_image_folder(spark, tmp_out).collect()
    assert file.length == len(file.content) and file.file == "pie/1.jpg"
