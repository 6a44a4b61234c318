"""PNG files made up for tests: a tiny encoder with a chosen filter per row."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _filter_row(kind: int, row: list[int], prev: list[int], bpp: int) -> list[int]:
    out = []
    for i, x in enumerate(row):
        a = row[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
        out.append((x - pred) & 255)
    return out


def _scanlines(arr: np.ndarray, filters) -> bytes:
    h, w, s = arr.shape
    raw = bytearray()
    if not w:
        return b""
    prev = [0] * (w * s)
    for y in range(h):
        row = arr[y].reshape(-1).tolist()
        kind = filters[y % len(filters)]
        raw.append(kind)
        raw.extend(_filter_row(kind, row, prev, s))
        prev = row
    return bytes(raw)


def encode_png(pixels: np.ndarray, color_type: int, filters=(0,), palette=None, interlaced=False) -> bytes:
    """pixels: h x w x samples uint8 (palette: h x w indices)."""
    arr = np.asarray(pixels, dtype=np.uint8)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    h, w, _ = arr.shape
    parts = [arr]
    if interlaced:  # every pass holds the pixels that halve the grid of those before
        parts = [arr[::8, ::8], arr[::8, 4::8], arr[4::8, ::4], arr[::4, 2::4], arr[2::4, ::2],
                 arr[::2, 1::2], arr[1::2]]
    raw = b"".join(_scanlines(p, filters) for p in parts)
    out = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, interlaced))
    if palette is not None:
        out += _chunk(b"PLTE", bytes(np.asarray(palette, dtype=np.uint8).reshape(-1)))
    return out + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")
