"""Byte-pair encoding and decoding of whole texts by a prefix-sharing trie.

Every prefix of a word has one last token in its encoding: the only token that
ends there and stands next to the last token of the prefix before it without
merging differently. So the distinct words of a task form a trie, walked depth
first in sorted order; a shared prefix keeps the states it already has, and a
word's ids are read off backwards from its end.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.support import key_and_text, prepare, slices
from foldwise.llm.vocab import Encoder, byte_letters, tokenizer_path
from foldwise.sources.tables import read_table

CUT_PIECES = 10_000  # cut in one call; bounds its memory
MAX_PAIRS = 500_000  # neighbouring tokens remembered by one Python worker
# Before a word, and how byte-level vocabularies write them.
WORD_SPACE, WORD_STARTS = (" ", "\n"), ("\u0120", "\u010a")


class TrieEncoder(Encoder):
    """Encodes pieces of text through last-token states of shared prefixes."""

    def __init__(self, path: str, dtype: str = "<u4"):
        super().__init__(path, spaced=True, dtype=dtype)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.vocab.items()}
        self.ranks = {tuple(m): r for r, m in enumerate(model["merges"])}
        # Each merged token's rank and two parts, and the rank at which two tokens merge.
        pairs = [(self.vocab[a], self.vocab[b]) for a, b in self.ranks]
        self.joined = {pair: r for r, pair in enumerate(pairs)}
        self.made = {self.vocab[a + b]: (r, pair) for (r, pair), (a, b) in
                     zip(enumerate(pairs), self.ranks, strict=True)}
        self.spines: dict[tuple[int, int], list] = {}
        self.longest = max(map(len, self.vocab))
        self.stable: dict[tuple[int, int], bool] = {}
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # The bytes that each id stands for.
        value = {c: b for b, c in enumerate(byte_letters())}
        self.spelled = [b""] * (max(*self.names, self.mark_id) + 1)
        for i, name in self.names.items():
            self.spelled[i] = bytes(value[c] for c in name)
        self.spelled[self.mark_id] = self.mark.encode()

    def merged(self, word: str) -> list[int]:
        """Ids of a short word by applying merges in rank order: the definition."""
        parts = list(word)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.vocab[p] for p in parts]

    def spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts of a token at its left (0) or right (1) end while it is merged.

        Each comes with the rank of the merge that takes it up; the token itself stays.
        """
        parts, rank = [], len(self.ranks)
        while True:
            parts.append((token, rank))
            if token not in self.made:
                return parts[::-1]
            rank, pair = self.made[token]
            token = pair[side]

    def _stay(self, left: int, right: int) -> bool:
        """Whether no merge across the border of two tokens comes before those inside them.

        A part is always made before it is merged further, so ranks rise along a spine.
        """
        for token, side in ((left, 1), (right, 0)):
            if (token, side) not in self.spines:
                self.spines[token, side] = self.spine(token, side)
        a, b = self.spines[left, 1], self.spines[right, 0]
        i = j = 0
        while True:
            (x, up_x), (y, up_y) = a[i], b[j]
            across = self.joined.get((x, y), len(self.ranks))
            if across < up_x and across <= up_y:  # of equal merges the left one comes first
                return False
            if up_x == up_y == len(self.ranks):
                return True
            if up_x <= up_y:
                i += 1
            else:
                j += 1

    def fits(self, left: int, right: int) -> bool:
        """Whether the tokens stay as they are side by side; left -1: a word's start."""
        known = self.stable.get((left, right))
        if known is None:
            known = (self.merged(self.names[right]) == [right] if left < 0
                     else self._stay(left, right))
            self.stable[left, right] = known
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of each distinct word, visiting their trie depth first.

        Only one token can end a prefix, so the likeliest starts are tried
        first: that of the last token before, then later ones, then earlier ones.
        """
        out, last, begins, before = {}, [-1], [0], ""
        vocab, stable, fits = self.vocab, self.stable, self.fits
        for word in sorted(words):
            depth, most = 0, min(len(word), len(before))
            while depth < most and word[depth] == before[depth]:
                depth += 1
            del last[depth + 1:], begins[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                near = begins[-1]
                for start in (*range(near, end), *range(near - 1, max(-1, end - self.longest - 1), -1)):
                    token = vocab.get(word[start:end])
                    if token is not None:
                        good = stable.get((last[start], token))
                        if good or good is None and fits(last[start], token):
                            last.append(token)
                            begins.append(start)
                            break
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end = begins[end]
            out[word] = ids[::-1]
            before = word
        return out

    def _cut(self, text: str) -> list:
        """The words that the tokenizer cuts a text into; a special token is its id."""
        first, *rest = text.split(self.mark)
        out: list = [w for w, _ in self.split(first)]
        for part in rest:
            out.append(self.mark_id)
            out += [w for w, _ in self.split(part)]
        return out

    def library_ids(self, text: str) -> list[int]:
        return self._learn([(text,)])[1].tolist()

    def _cut_all(self, pieces: Iterable) -> dict[object, list]:
        """The words of each piece; pieces with white space only in front are cut in one go."""
        plain, out = [], {}
        for p in pieces:
            text = self.text_of(p)
            if (not isinstance(p, tuple) and text[:1] in WORD_SPACE and text[-1:].strip()
                    and self.mark[0] not in text):
                plain.append((p, text))
            else:
                out[p] = self._cut(text)
        for at in range(0, len(plain), CUT_PIECES):
            some = plain[at:at + CUT_PIECES]
            words = [w for w, _ in self.split("".join(t for _, t in some))]
            starts = [i for i, w in enumerate(words) if w[0] in WORD_STARTS]
            if len(starts) != len(some):
                out |= {p: self._cut(t) for p, t in some}
                continue
            for (p, _), a, b in zip(some, starts, [*starts[1:], len(words)], strict=True):
                out[p] = words[a:b]
        return out

    def _learn(self, pieces: list) -> tuple[list, np.ndarray, np.ndarray]:
        if len(self.stable) > MAX_PAIRS:
            self.stable.clear()
        cut = self._cut_all(pieces)
        code = np.dtype(self.dtype).char
        words = set().union(*cut.values()) - {self.mark_id}
        packed = {w: array(code, i).tobytes() for w, i in self.encode_words(words).items()}
        packed[self.mark_id] = array(code, [self.mark_id]).tobytes()
        found = [b"".join([packed[w] for w in words]) for words in cut.values()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // np.dtype(self.dtype).itemsize
        return list(cut), np.frombuffer(b"".join(found), self.dtype), sizes


_WORKER: dict[str, TrieEncoder] = {}


def trie_encoder(path: str) -> TrieEncoder:
    """One encoder per Python worker and file."""
    if path not in _WORKER:
        _WORKER[path] = TrieEncoder(path)
    return _WORKER[path]


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id and ids (array of int) of every whole text; a null text counts as empty.

    Repeated rows stay; no shuffle is needed.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        coder = trie_encoder(tokenizer)
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for part in slices(pa.record_batch([texts], names=["text"])):
            new, starts = coder.encode(part.column("text"))
            ids.append(new.view(np.int32))
            sizes.append(np.diff(starts))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                        pa.array(np.concatenate(ids)))

    prepare(docs.sparkSession)
    return key_and_text(docs, id_col, text_col, missing="").select("doc_id", encoded("text").alias("ids"))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of (doc_id, ids) with the text that the ids spell.

    Right after `encode_texts`, both run in one Python worker, so a task holds one encoder.
    """
    @F.arrow_udf("ids array<int>, text string")
    def decoded(lists: pa.Array) -> pa.Array:
        spelled = trie_encoder(tokenizer).spelled
        ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        texts = pa.array((b"".join([spelled[i] for i in ids[a:b].tolist()]).decode("utf-8", "replace")
                          for a, b in zip(ends, ends[1:], strict=False)), pa.string())
        return pa.StructArray.from_arrays([lists, texts], ["ids", "text"])

    prepare(encoded.sparkSession)
    # Not to be copied into a later filter, which would encode and decode once more.
    rows = encoded.select("doc_id", decoded.asNondeterministic()("ids").alias("row"))
    return rows.select("doc_id", "row.ids", "row.text")


def encoding_digests(spark: SparkSession, data_dir: str,
                     tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
