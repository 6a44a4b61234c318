"""Write a fitted perceptron as an ONNX model (protobuf wire format).

The graph takes channels-first images [N, 3, S, S] (N is a dynamic batch
axis), optionally averages pool x pool blocks, moves channels last, flattens, and applies the affine layers with
sigmoid activations between them; its output is the logits [N, C].
"""

from __future__ import annotations

import numpy as np

FLOAT, INT64 = 1, 7  # ONNX tensor element types
OPSET = 13
IR_VERSION = 7


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        byte = n & 0x7F
        n >>= 7
        if n:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _field(num: int, payload: bytes) -> bytes:
    return _varint(num << 3 | 2) + _varint(len(payload)) + payload


def _int_field(num: int, value: int) -> bytes:
    return _varint(num << 3) + _varint(value)


def _text(num: int, value: str) -> bytes:
    return _field(num, value.encode())


def tensor(name: str, values: np.ndarray, kind: int = FLOAT) -> bytes:
    arr = np.ascontiguousarray(values, dtype=np.float32 if kind == FLOAT else np.int64)
    dims = b"".join(_int_field(1, d) for d in arr.shape)
    return dims + _int_field(2, kind) + _text(8, name) + _field(9, arr.tobytes())


def value_info(name: str, dims: list) -> bytes:
    shape = b"".join(_field(1, _text(2, d) if isinstance(d, str) else _int_field(1, d)) for d in dims)
    tensor_type = _int_field(1, FLOAT) + _field(2, shape)
    return _text(1, name) + _field(2, _field(1, tensor_type))


def node(op: str, inputs: list[str], outputs: list[str], name: str, attrs: bytes = b"") -> bytes:
    body = b"".join(_text(1, i) for i in inputs) + b"".join(_text(2, o) for o in outputs)
    return body + _text(3, name) + _text(4, op) + attrs


def _ints_attribute(name: str, values: list[int]) -> bytes:
    # AttributeProto: name (1), ints (8), type INTS = 7 (20)
    return _field(5, _text(1, name) + b"".join(_int_field(8, v) for v in values) + _int_field(20, 7))


def perceptron_model(params: list[tuple[np.ndarray, np.ndarray]], size: int, pool: int = 1) -> bytes:
    """ONNX bytes for input [N, 3, size, size] -> logits [N, classes]; with
    pool > 1 the image is first averaged over pool x pool blocks."""
    nodes, inits = [], []
    source = "input"
    if pool > 1:
        attrs = _ints_attribute("kernel_shape", [pool, pool]) + _ints_attribute("strides", [pool, pool])
        nodes.append(node("AveragePool", ["input"], ["pooled"], "pool", attrs))
        source = "pooled"
    cells = size // pool
    nodes.append(node("Transpose", [source], ["hwc"], "to_hwc", _ints_attribute("perm", [0, 2, 3, 1])))
    inits.append(tensor("flat_shape", np.array([-1, cells * cells * 3]), INT64))
    nodes.append(node("Reshape", ["hwc", "flat_shape"], ["h0"], "flatten"))
    current = "h0"
    for i, (w, b) in enumerate(params):
        inits.append(tensor(f"W{i}", w))
        inits.append(tensor(f"b{i}", b))
        nodes.append(node("MatMul", [current, f"W{i}"], [f"m{i}"], f"matmul{i}"))
        last = i == len(params) - 1
        out = "logits" if last else f"z{i}"
        nodes.append(node("Add", [f"m{i}", f"b{i}"], [out], f"add{i}"))
        if not last:
            nodes.append(node("Sigmoid", [out], [f"h{i + 1}"], f"sigmoid{i}"))
            current = f"h{i + 1}"
    classes = params[-1][1].shape[0]
    graph = (b"".join(_field(1, n) for n in nodes) + _text(2, "perceptron")
             + b"".join(_field(5, t) for t in inits)
             + _field(11, value_info("input", ["N", 3, size, size]))
             + _field(12, value_info("logits", ["N", classes])))
    opset = _text(1, "") + _int_field(2, OPSET)
    return _int_field(1, IR_VERSION) + _text(2, "foldwise") + _field(8, opset) + _field(7, graph)
