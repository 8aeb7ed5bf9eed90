"""Token ids of whole text batches, encoding every distinct word once.

Byte-pair tokenizers treat a text piece by piece, and in running text most
pieces repeat. A batch is cut where a piece surely ends, each distinct piece
is encoded by the ``tokenizers`` library once per worker, and the ids of the
texts are put together with numpy. The result equals encoding each text whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from clickstrand.llm.bytewords import LOWER, ragged, span_hashes

#: Distinct pieces that a worker remembers before it starts afresh (about 40 bytes each).
REMEMBERED = 4_000_000

#: A special token of both vocabularies; between two pieces it keeps them apart.
_SEPARATOR = "<|endoftext|>"

_ALNUM = np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])
_STOP = np.array([b in b".," for b in range(256)])
_BLANK = np.array([b in b" \n" for b in range(256)])
_SPACE = np.array([b in b" \t\n\v\f\r\x1c\x1d\x1e\x1f" for b in range(256)])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder that the
    environment variable TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _wide_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of the last byte of white-space characters beyond ASCII."""
    found = []
    two = np.flatnonzero(data[:-1] == 0xC2)
    found.append(two[np.isin(data[two + 1], (0x85, 0xA0))] + 1)
    three = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)) if len(data) > 2 else np.empty(0, int)
    code = (data[three].astype(np.int64) << 16) | (data[three + 1].astype(np.int64) << 8) | data[three + 2]
    wide = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
    found.append(three[np.isin(code, wide)] + 2)
    return np.concatenate(found)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where no token can reach across: document starts, white space
    after a visible character, and a full stop or comma after a letter or digit."""
    space = _SPACE[data]
    if len(data):
        space[_wide_spaces(data)] = True
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (_BLANK[data[1:]] & ~space[:-1]) | (_STOP[data[1:]] & _ALNUM[data[:-1]])
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class TokenEncoder:
    """Encodes text batches with one vocabulary file. A special token's string inside a
    text gives that token, or without ``special_tokens`` ordinary text."""

    def __init__(self, path: str, special_tokens: bool = True):
        self._bulk = Tokenizer.from_file(path)
        self._single = Tokenizer.from_file(path)
        self._single.encode_special_tokens = not special_tokens
        self.size = self._bulk.get_vocab_size()
        self._separator = self._bulk.token_to_id(_SEPARATOR)
        #: Case and white space don't matter to this vocabulary.
        self._lower = self._bulk.encode("A\nb", add_special_tokens=False).ids == self._bulk.encode("a b", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)
        self._ids = np.empty(1 << 20, np.uint32)
        self._used = 0

    def _encode(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of ``data`` in a row, and their number for each piece."""
        mark = np.frombuffer(_SEPARATOR.encode(), np.uint8)
        ends = np.cumsum(lengths + len(mark))
        text = np.empty(int(ends[-1]), np.uint8)
        text[ragged(ends - lengths - len(mark), lengths)] = data[ragged(starts, lengths)]
        text[(ends[:, None] - len(mark) + np.arange(len(mark))).ravel()] = np.tile(mark, len(ends))
        ids = np.array(self._bulk.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self._separator)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _encode_alone(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same, one piece at a time: for pieces that may hold a special token's string."""
        ids = [self._single.encode(data[a:a + n].tobytes().decode(), add_special_tokens=False).ids
               for a, n in zip(starts, lengths, strict=True)]
        return np.array([x for own in ids for x in own], np.uint32), np.array([len(own) for own in ids], np.int64)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        marks = np.concatenate([[0], np.cumsum((data[:-1] == ord("<")) & (data[1:] == ord("|"))), [0]])
        marks[-1] = marks[-2]
        odd = marks[starts + lengths] > marks[starts]
        for chosen, encode in ((~odd, self._encode), (odd, self._encode_alone)):
            own = np.flatnonzero(chosen)
            for part in np.array_split(own, len(own) // 4000 + 1) if len(own) else []:
                self._remember(keys[part], *encode(data, starts[part], lengths[part]))
        order = np.argsort(self._keys)
        self._keys, self._starts, self._lengths = self._keys[order], self._starts[order], self._lengths[order]

    def _remember(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ids[self._used:self._used + len(ids)] = ids
        self._keys = np.concatenate([self._keys, keys])
        self._starts = np.concatenate([self._starts, self._used + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._used += len(ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, and the number of ids before each
        document (one more entry than documents)."""
        starts, where, lengths = self._look_up(data, offsets)
        ids = self._ids[ragged(self._starts[where], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(starts, offsets)]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of ids of each document."""
        starts, _, lengths = self._look_up(data, offsets)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return np.diff(before[np.searchsorted(starts, offsets)])

    def _look_up(self, data, offsets):
        starts = piece_starts(data, offsets)
        if self._lower and b"<|" not in data.tobytes():  # special tokens are written in one case
            data = LOWER[data]
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts + self._lower * (data[starts] == ord(" ")), ends) if len(data) else starts
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inner = at < len(self._keys)
        known[inner] = self._keys[at[inner]] == distinct[inner]
        if not known.all():
            new = first[~known]
            self._learn(distinct[~known], data, starts[new], ends[new] - starts[new])
            at = np.searchsorted(self._keys, distinct)
        where = at[inverse]
        return starts, where, self._lengths[where]


@lru_cache(maxsize=2)
def encoder(path: str, special_tokens: bool = True) -> TokenEncoder:
    """The encoder of this worker process for a vocabulary file."""
    return TokenEncoder(path, special_tokens)
