"""Byte-level BPE encoding of Arrow text columns, with each distinct word encoded once."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.buffers import span_hashes, text_bytes

CACHED_WORDS = 1_500_000
_JOINED_WORDS = 200
_PIECE, _BATCH = 1 << 16, 1 << 20  # characters encoded in one piece and at once
_CUT = re.compile(r"\S(?=\s)")
_SPACE = "Ġ"  # how byte-level vocabularies write a leading space
_ASCII_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_MAY_BE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])  # first bytes of the other white space


class TextEncoder:
    """Encodes texts as a byte-level BPE tokenizer file does, several times faster on ordinary prose.

    A byte-level tokenizer never merges across a space that stands between two other characters, so a text's ids are
    those of its words, each with the space before it. Every distinct word is encoded once; up to CACHED_WORDS of them
    are kept, by a 64-bit hash, for later texts. The tokenizer itself encodes texts with runs of white space and those
    with special tokens, in bounded pieces: no token holds white space after another character, so a text can be cut there.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._special = "|".join(special) or r"\z."
        vocabulary = self.tokenizer.get_vocab()
        self._starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._starts_word[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._marks = {mark: np.uint32(vocabulary[mark]).tobytes() for mark in ",." if mark in vocabulary}
        self._hashes = np.zeros(0, np.uint64)  # of known words, ascending
        self._at = np.zeros(0, np.int64)  # where each one's ids start in _ids
        self._sizes = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _encode_all(self, texts: list[str]) -> list[np.ndarray]:
        out: list[list[np.ndarray]] = [[] for _ in texts]
        batch, size = [], 0

        def encode() -> None:
            encoded = self.tokenizer.encode_batch_fast([piece for _, piece in batch], add_special_tokens=False)
            for (i, _), e in zip(batch, encoded, strict=True):
                out[i].append(np.array(e.ids, np.uint32))

        for i, text in enumerate(texts):
            start = 0
            while start < len(text):
                cut = _CUT.search(text, start + _PIECE)
                end = cut.end() if cut else len(text)
                batch.append((i, text[start:end]))
                size, start = size + end - start, end
                if size >= _BATCH:
                    encode()
                    batch, size = [], 0
        encode()
        return [ids[0] if len(ids) == 1 else np.concatenate([np.zeros(0, np.uint32), *ids]) for ids in out]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of " " + word for each word; no word holds a space or starts with white space."""
        marks = self._marks
        stems = [w[:-1] if w[-1] in marks and w[:-1].isalpha() else w for w in words]
        distinct = list(dict.fromkeys(stems))
        joined = [" " + " ".join(distinct[i : i + _JOINED_WORDS]) for i in range(0, len(distinct), _JOINED_WORDS)]
        ids = np.concatenate(self._encode_all(joined))
        cuts = [*(np.flatnonzero(self._starts_word[ids]) * 4).tolist(), len(ids) * 4]
        data = ids.tobytes()
        of = {w: data[a:b] for w, a, b in zip(distinct, cuts[:-1], cuts[1:], strict=True)}
        return [of[s] if s is w else of[s] + marks[w[-1]] for w, s in zip(words, stems, strict=True)]

    def _look_up(self, words: pa.Array, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the offset and number of ids of each usable word in them."""
        data, at = text_bytes(words)
        hashes = span_hashes(data, at[:-1], at[1:])
        order = np.argsort(hashes)
        ranked = hashes[order]
        place = np.searchsorted(self._hashes, ranked)
        found = np.zeros(len(ranked), bool)
        inside = place < len(self._hashes)
        found[inside] = self._hashes[place[inside]] == ranked[inside]
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[order[found]], sizes[order[found]] = self._at[place[found]], self._sizes[place[found]]
        new = ~found & usable[order]
        flat = self._ids
        if new.any():
            entries = self._encode_words(words.take(pa.array(order[new])).to_pylist())
            n = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
            at = len(flat) + np.cumsum(n) - n
            flat = np.concatenate([flat, np.frombuffer(b"".join(entries), np.uint32)])
            starts[order[new]], sizes[order[new]] = at, n
            if len(self._hashes) < CACHED_WORDS:
                self._hashes = np.insert(self._hashes, place[new], ranked[new])
                self._at = np.insert(self._at, place[new], at)
                self._sizes = np.insert(self._sizes, place[new], n)
                self._ids = flat
        return flat, starts, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (uint32), and each text's offset in them. A null text has none."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        texts = texts.cast(pa.large_string()).fill_null("")
        parts = pc.split_pattern(texts, " ")
        first = parts.offsets.to_numpy()[:-1].astype(np.int64)
        first -= first[0]
        words = parts.flatten().dictionary_encode()
        codes, words = words.indices.to_numpy().astype(np.int64), words.dictionary
        data, at = text_bytes(words)
        lead = np.append(data, np.uint8(32))[at[:-1]]
        odd = _ASCII_SPACE[lead] | (at[1:] == at[:-1])
        for i in np.flatnonzero(_MAY_BE_SPACE[lead] & ~odd).tolist():
            odd[i] = words[i].as_py()[0].isspace()
        odd |= pc.match_substring_regex(words, self._special).to_numpy(zero_copy_only=False)
        flat, starts, sizes = self._look_up(words, ~odd)

        # the first word of a text has no space before it; a text with a run of white space is one long "word"
        has_run = odd[codes]
        has_run[first] = False
        whole = np.logical_or.reduceat(has_run, first)
        keep = ~np.repeat(whole, np.diff(np.append(first, len(codes))))
        keep[first] = True
        heads = words.take(pa.array(codes[first])).to_pylist()
        for i in np.flatnonzero(whole).tolist():
            heads[i] = texts[i].as_py()
        heads = self._encode_all(heads)
        n = np.fromiter(map(len, heads), np.int64, len(heads))
        codes[first] = len(words) + np.arange(len(first))
        starts = np.concatenate([starts, len(flat) + np.cumsum(n) - n])
        sizes = np.concatenate([sizes, n])
        flat = np.concatenate([flat, *heads])

        codes, of_text = codes[keep], np.cumsum(keep)[first] - 1
        n = sizes[codes]
        ends = np.cumsum(n)
        total = int(ends[-1])
        ids = flat[np.arange(total) + np.repeat(starts[codes] - (ends - n), n)]
        return ids, np.append((ends - n)[of_text], total)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, read once per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
