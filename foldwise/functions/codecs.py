"""One reader for the image formats of the collection.

PNG is read here. JPEG is decoded by the JVM beforehand (see
`sources.image_folder.readable_images`) and arrives as raw pixels; in streams it
needs Pillow on the workers.
"""

from __future__ import annotations

import io
import struct

import numpy as np

from foldwise.functions.png import read_png

try:
    from PIL import Image
except ImportError:
    Image = None

JPEG_START = b"\xff\xd8\xff"
RAW_START = b"\0raw pixels\0"  # then height, width, source channels and RGB values


def is_jpeg(data: bytes | None) -> bool:
    return data is not None and bytes(data[:3]) == JPEG_START


def raw_pixels(rgb: np.ndarray, channels: int) -> bytes:
    """An RGB uint8 array as bytes that `read_image` takes."""
    return RAW_START + struct.pack("<III", *rgb.shape[:2], channels) + rgb.tobytes()


def read_image(data: bytes | None) -> tuple[int, int, int, np.ndarray] | None:
    """(height, width, source channels, RGB uint8 array), or None when undecodable."""
    if data is not None and bytes(data[:len(RAW_START)]) == RAW_START:
        at = len(RAW_START)
        height, width, channels = struct.unpack_from("<III", data, at)
        return height, width, channels, np.frombuffer(data, np.uint8, offset=at + 12).reshape(height, width, 3)
    if not is_jpeg(data) or Image is None:
        return read_png(data)
    try:
        with Image.open(io.BytesIO(bytes(data))) as image:
            rgb = np.asarray(image.convert("RGB"))
            return *rgb.shape[:2], len(image.getbands()), rgb
    except (OSError, SyntaxError, ValueError):
        return None


def reject_reason(data: bytes | None) -> str:
    """Why `read_image` gave nothing for these bytes."""
    return "no JPEG codec" if is_jpeg(data) and Image is None else "corrupt"
