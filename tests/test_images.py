"""Image jobs: PNG round trips, resize definition, normalisation, layouts, ingest."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from foldwise.functions.png import read_png
from tests.oracle import assert_same
from tests.pngs import encode_png

RNG = np.random.default_rng(3)


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_png_rgb_round_trip(filters):
    img = RNG.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    h, w, c, rgb = read_png(encode_png(img, 2, filters))
    assert (h, w, c) == (7, 5, 3) and np.array_equal(rgb, img)


def test_png_grey_rgba_palette():
    grey = RNG.integers(0, 256, size=(4, 6), dtype=np.uint8)
    _, _, c, rgb = read_png(encode_png(grey, 0, (4,)))
    assert c == 1 and np.array_equal(rgb, np.repeat(grey[:, :, None], 3, axis=2))
    rgba = RNG.integers(0, 256, size=(3, 3, 4), dtype=np.uint8)
    _, _, c, rgb = read_png(encode_png(rgba, 6, (3,)))
    assert c == 4 and np.array_equal(rgb, rgba[:, :, :3])
    pal = RNG.integers(0, 256, size=(4, 3), dtype=np.uint8)
    idx = RNG.integers(0, 4, size=(2, 5), dtype=np.uint8)
    _, _, _, rgb = read_png(encode_png(idx, 3, (0,), palette=pal))
    assert np.array_equal(rgb, pal[idx])


def test_png_rejects_damaged_bytes():
    # The damaged files below are made up for the test by cutting a valid PNG.
    good = encode_png(RNG.integers(0, 256, size=(4, 4, 3), dtype=np.uint8), 2)
    assert read_png(good[:-12]) is None          # no end chunk
    assert read_png(good[: len(good) // 2]) is None
    assert read_png(b"") is None and read_png(None) is None
    assert read_png(b"not an image at all") is None


def _pieces(udf, *columns):
    """What a pixel function sends back for one batch of these columns."""
    series = tuple(pd.Series(c, dtype=object) for c in columns)
    return list(udf.func(iter([series if len(series) > 1 else series[0]])))
