"""Whole-text token ids from a tokenizers file, encoding each distinct word once.

White space always ends a word for the tokenizers used here, so the ids of a
text are the ids of its white-space separated pieces joined together. Arrow cuts
the texts and lists their distinct pieces; a task asks the library for new ones
only, and numpy joins the ids.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces remembered by one Python worker; beyond that the less used half is forgotten.
MAX_PIECES = 400_000
# Pieces with more bytes of ids are rarely seen twice and are not remembered.
MAX_PIECE_BYTES = 120
ROW_PIECES = 2_000  # new pieces encoded in one call
# Letters and a mark behind them, which is a word of its own.
PLAIN_AND_STOP = r"^\p{L}+[.,;:!?|]$"
BETWEEN = "|"
# A word of letters that every version of Unicode has, and marks that are a word of their own behind one.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017e"
MARKS = ",.;:!?#$%&*)"
# Where two white-space characters meet, pieces can't be encoded on their own.
DOUBLE_SPACE = (r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                r"\x{202f}\x{205f}\x{3000}]{2}")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in set(shown))
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file of `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def strings(column: pa.Array) -> list[str]:
    """The strings of a column, several times faster than by to_pylist."""
    return column.to_numpy(zero_copy_only=False).tolist()


def joined_runs(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of `ids` in a row, and where each one starts there, the end included."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.arange(starts[-1]) + np.repeat(first - starts[:-1], sizes)], starts


class Encoder:
    """Encodes texts to ids packed as little-endian integers of `dtype`.

    `spaced`: the tokenizer keeps white space in its tokens (byte-level BPE);
    otherwise it drops white space.
    """

    def __init__(self, path: str, spaced: bool, dtype: str = "<u4"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.spaced, self.dtype = spaced, dtype
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark_id, self.mark = next((i, t.content) for i, t in added.items() if t.special)
        # Remembered pieces by number; piece k has the ids from bounds[k] to bounds[k + 1].
        self.known: dict = {}
        self.ids, self.bounds = np.zeros(0, dtype), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int32)
        # Tokens by which pieces encoded in a row are told apart: those that start with white
        # space, or those that end a word.
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self.marks = "".join(c for c in MARKS if c not in self.mark)
        self.letters = dict(enumerate(byte_letters()))
        self.edges = np.zeros(max(*vocab.values(), *added) + 1, bool)
        self.between = vocab.get(BETWEEN + "</w>", -1)
        for token, i in vocab.items():
            self.edges[i] = token[0] in "\u0120\u010a" if spaced else token.endswith("</w>")

    def library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pieces, those that each distinct string between white space is made of,
        the numbers of these strings in text order, and where each text starts there.

        With `spaced`, marks behind a word are a piece of their own, as most words come
        with several. They have no white space before them and come as a tuple; so do a
        text's first piece and a whole text without a safe cut.
        """
        if self.spaced:
            whole = pc.match_substring_regex(texts, DOUBLE_SPACE)
            lists = pc.split_pattern(pc.replace_substring(
                pc.if_else(whole, "", texts), "\n", " \n"), " ")
        else:
            lists = pc.ascii_split_whitespace(texts)
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        pieces = lists.flatten()
        coded = pieces.dictionary_encode()
        numbers, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        if not self.spaced:
            return strings(names), np.arange(len(names))[:, None], numbers, starts
        # Strings that only start texts aren't needed with white space before them.
        n = len(names)
        numbers[starts[:-1]] = n + np.arange(len(texts))
        used = np.zeros(n + len(texts), bool)
        used[numbers] = used[n:] = True
        names = names.filter(pa.array(used[:n]))
        words = pc.utf8_rtrim(names, characters=self.marks)
        cut = pc.and_(pc.not_equal(pc.binary_length(words), pc.binary_length(names)),
                      pc.match_substring_regex(words, f"[{LETTERS}]$"))
        words = pc.if_else(cut, words, names).dictionary_encode()
        behind = pc.replace_substring_regex(names.filter(cut), f"(?s)^.*[{LETTERS}]", "")
        first = pc.if_else(whole, texts, pieces.take(pa.array(starts[:-1])))
        bare = pa.concat_arrays([first, behind, pa.array([""], first.type)]).dictionary_encode()
        places = bare.indices.to_numpy() + len(words.dictionary)
        parts = np.full((len(names) + len(texts), 2), places[-1], np.int64)
        parts[:, 0] = np.concatenate([words.indices.to_numpy(), places[:len(texts)]])
        parts[np.flatnonzero(cut), 1] = places[len(texts):-1]
        return (strings(words.dictionary) + [(t,) for t in strings(bare.dictionary)], parts,
                (np.cumsum(used) - 1)[numbers], starts)

    def text_of(self, piece: str | tuple) -> str:
        """The text that a piece stands for."""
        if isinstance(piece, tuple):
            return piece[0]
        return piece if not self.spaced or piece[:1] == "\n" else " " + piece

    def _learn(self, pieces: list) -> tuple[list, np.ndarray, np.ndarray]:
        """New pieces in some order, their ids in a row, and how many ids each has."""
        n = len(pieces)
        while n and isinstance(pieces[n - 1], tuple):
            n -= 1
        words = np.zeros(len(pieces), np.int64)  # edge tokens of a plain piece; 0 if it is not plain
        names = pa.array(pieces[:n], pa.string())
        if self.spaced:
            plain = pc.greater(pc.binary_length(names), pc.cast(pc.starts_with(names, "\n"), pa.int32()))
            words[:n] = pc.and_not(plain, pc.match_substring(names, self.mark[0])).to_numpy(zero_copy_only=False)
        else:
            words[:n] = pc.utf8_is_alpha(names).to_numpy(zero_copy_only=False)
            words[:n] += 2 * pc.match_substring_regex(names, PLAIN_AND_STOP).to_numpy(zero_copy_only=False)
        order, ids, sizes = [], [], []
        single = np.zeros(len(pieces), bool)
        if self.spaced:
            single[:n] = pc.match_substring_regex(names, f"^[{LETTERS}]+$").to_numpy(zero_copy_only=False)
        learned = [(self._single_words, np.flatnonzero(single)),
                   (self._plain_row, np.flatnonzero(~single & (words > 0))),
                   (self._marked_row, np.flatnonzero(~single & (words == 0)))]
        for learn, which in learned:
            some = [pieces[i] for i in which.tolist()]
            for at in range(0, len(some), ROW_PIECES):
                row = some[at:at + ROW_PIECES]
                found = learn(row, words[which[at:at + ROW_PIECES]]) or self._each(row)
                order += row
                ids.append(found[0])
                sizes.append(found[1])
        none = np.zeros(0, self.dtype)
        return order, np.concatenate([none, *ids]), np.concatenate([none.astype(np.int64), *sizes])

    def _row_ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                        dtype=self.dtype)

    def _single_words(self, pieces: list[str], words: np.ndarray) -> tuple:
        """Give words of letters straight to the tokenizer's model: there is nothing to cut."""
        spelled = [p if p.isascii() else p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        found = [[t.id for t in self.model.tokenize("\u0120" + p)] for p in spelled]
        return (np.fromiter(chain.from_iterable(found), self.dtype),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _plain_row(self, pieces: list[str], words: np.ndarray) -> tuple | None:
        """Encode plain pieces as one text, and cut its ids at their edge tokens."""
        ids = self._row_ids((" " + " ".join(pieces)).replace(" \n", "\n") if self.spaced else " ".join(pieces))
        edges = np.flatnonzero(self.edges[ids])
        if len(edges) != words.sum():  # some letters are words of their own
            return None
        cuts = np.append(edges, len(ids)) if self.spaced else np.append(0, edges[np.cumsum(words) - 1] + 1)
        return ids, np.diff(cuts)

    def _marked_row(self, pieces: list, words: np.ndarray) -> tuple | None:
        """Encode other pieces as one text with a mark of its own between any two."""
        if self.spaced or any(BETWEEN in p or self.mark[0] in p for p in pieces):
            return None
        ids = self._row_ids(f" {BETWEEN} ".join([*pieces, ""]))
        marks = np.flatnonzero(ids == self.between)
        if len(marks) != len(pieces):
            return None
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _each(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            [self.text_of(p) for p in pieces], add_special_tokens=False)]
        return (np.array([i for ids in found for i in ids], self.dtype),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _remember(self, pieces: list) -> int:
        """Add new pieces to the table; the number of those that are to stay there."""
        pieces, ids, sizes = self._learn(pieces)
        long = sizes * self.ids.itemsize > MAX_PIECE_BYTES
        if long.any():  # these go last, to be forgotten first
            order = np.argsort(long, kind="stable")
            starts = np.cumsum(sizes) - sizes
            ids, _ = joined_runs(ids, starts[order], sizes[order])
            pieces, sizes = [pieces[i] for i in order.tolist()], sizes[order]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int32)])
        return len(self.known) - int(long.sum())

    def _forget(self, stay: int) -> None:
        """Keep the first `stay` pieces, or the more used half where there are too many."""
        while len(self.known) > stay:
            self.known.popitem()
        if stay > MAX_PIECES:
            keep = np.sort(np.argsort(self.uses[:stay], kind="stable")[-(MAX_PIECES // 2):])
            names = list(self.known)
            self.known = {names[k]: i for i, k in enumerate(keep.tolist())}
            self.ids, self.bounds = self._joined(keep)
            self.uses = self.uses[keep] // 2
        else:
            self.bounds, self.uses = self.bounds[:stay + 1], self.uses[:stay]
            self.ids = self.ids[:self.bounds[-1]]

    def _joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered pieces in a row, and where each piece starts, the end included."""
        return joined_runs(self.ids, self.bounds[numbers], np.diff(self.bounds)[numbers])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts, the end included."""
        pieces, parts, numbers, starts = self._pieces(texts)
        stay = len(self.known)
        table = np.array([self.known.get(p, -1) for p in pieces], np.int64)
        missing = np.flatnonzero(table < 0)
        if len(missing):
            new = [pieces[i] for i in missing.tolist()]
            stay = self._remember(new)
            table[missing] = [self.known[p] for p in new]
        self.uses[table] += 1
        ids, at = self._joined(table[parts.ravel()])
        at = at[::parts.shape[1]]
        ids, at = joined_runs(ids, at[:-1][numbers], np.diff(at)[numbers])
        self._forget(stay)
        return ids, at[starts]


_ENCODERS: dict[tuple, Encoder] = {}


def encoder(path: str, spaced: bool, dtype: str = "<u4") -> Encoder:
    """One encoder per Python worker and tokenizer, so tasks share what it learned."""
    key = (path, spaced, dtype)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(path, spaced, dtype)
    return _ENCODERS[key]
