"""Byte-pair encoding of whole texts by longest matches that are checked pair by pair.

An Aho-Corasick automaton over the vocabulary gives the longest token at each position.
A sequence of tokens is what the ranked merges give exactly if each two neighbours are:
merging the text of the two must give these two again. The answers are kept in a table
of pairs. Where neighbours do not fit, the encoder tries the next shorter token and steps
back when none is left; a position that failed once is not tried again, so the work stays
linear in the text. Decoding gathers token texts from one string through a table of offsets.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: BPE with a word-end
suffix over byte-level symbols, lower-cased and NFC-normalised text, white space dropped.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.batches import map_batches, pieces, texts_of

#: Added to the code of a word's last symbol, so that word ends are symbols of their own.
_END = 0x400
#: White space as Unicode defines it (str.split() also splits at the codes 1C to 1F).
_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")
_CONTROLS = re.compile(r"[\x1c-\x1f]")
#: Below it, letters and digits are the same in every Unicode version; other pieces are
#: normalised and cut into words by the tokenizers library, whose version decides.
_LATIN_END = "\u0250"
#: Pieces of white-space-free text kept with their ids in each Python worker.
_KEPT = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEndBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.rules = Tokenizer.from_file(path)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")

        def inner(token: str) -> str:
            return token[: -len(suffix) - 1] + chr(ord(token[-len(suffix) - 1]) + _END) if token.endswith(suffix) else token

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {inner(t): i for t, i in model["vocab"].items() if t not in added}
        self.texts = {i: t for t, i in self.ids.items()}
        self.sizes = {i: len(t) for i, t in self.texts.items()}
        self.ranks = {(inner(a), inner(b)): rank for rank, (a, b) in enumerate(merges)}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.symbols = byte_symbols()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.kept: dict[str, bytes] = {}
        self.split = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.added = {t: np.array([i], dtype="<u4").tobytes() for t, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in added.items()}
        parts = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.lengths = np.array([len(p) for p in parts], dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.blob = np.frombuffer(b"".join(parts), dtype=np.uint8)

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the text of the two tokens gives the two tokens again."""
        known = self.pairs.get((left, right))
        if known is None:
            a, b = self.texts[left], self.texts[right]
            known = self.pairs[left, right] = self._merged(a + b) == [a, b]
        return known

    def _merged(self, symbols: str) -> list[str]:
        parts = list(symbols)
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda p: self.ranks.get(p, len(self.ranks)))
            if best not in self.ranks:
                break
            out, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and (parts[i], parts[i + 1]) == best:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def word(self, symbols: str) -> list[int]:
        """Token ids of one word, given as byte symbols with the last one marked."""
        whole = self.ids.get(symbols)
        if whole is not None and self._reached(whole, symbols):
            return [whole]
        greedy = [i for _, i in self.automaton.iter_long(symbols)]
        if sum([self.sizes[i] for i in greedy]) == len(symbols) and all(map(self.fits, greedy, greedy[1:])):
            return greedy
        return self._backtrack(symbols)

    @functools.lru_cache(maxsize=1 << 17)
    def _reached(self, token: int, symbols: str) -> bool:
        return self._merged(symbols) == [symbols]

    def _backtrack(self, symbols: str) -> list[int]:
        sizes, pairs = self.sizes, self.pairs
        starts: list[list[int]] = [[] for _ in symbols]  # tokens left to try at each position
        for end, token in self.automaton.iter(symbols):
            starts[end + 1 - sizes[token]].append(token)  # shortest first
        failed = bytearray(len(symbols) + 1)
        path: list[int] = []
        at = 0
        while at < len(symbols):
            left = starts[at]
            while left:
                token = left.pop()
                end = at + sizes[token]
                if not failed[end] and (not path or pairs.get((path[-1], token)) or self.fits(path[-1], token)):
                    path.append(token)
                    at = end
                    break
            else:
                failed[at] = 1
                at -= sizes[path.pop()]
        return path

    def _piece(self, piece: str) -> bytes:
        """Ids (little-endian 32-bit) of a text without white space."""
        if not piece:
            return b""
        if piece.isascii() and piece.isprintable():
            words = self.split.findall(piece.lower())  # these characters stand for themselves
        elif max(piece) < _LATIN_END:
            words = ["".join([self.symbols[b] for b in w.encode()]) for w in self.split.findall(unicodedata.normalize("NFC", piece).lower())]
        else:
            words = [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))]
        ids: list[int] = []
        for symbols in words:
            ids += self.word(symbols[:-1] + chr(ord(symbols[-1]) + _END))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.added_pattern and "<" in text and self.added_pattern.search(text):
            return b"".join(self.added.get(t) or self._plain(t) for t in self.added_pattern.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        words = _SPACE.split(text) if _CONTROLS.search(text) else text.split()
        kept, out = self.kept, []
        for word in words:
            ids = kept.get(word)
            if ids is None:
                ids = self._piece(word)
                if len(word) <= 64:
                    if len(kept) >= _KEPT:
                        kept.clear()
                    kept[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of the tokens, joined by spaces."""
        tokens = np.frombuffer(ids, dtype="<u4")
        if not len(tokens):
            return b""
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.offsets[tokens] - ends + lengths, lengths)
        return self.blob[shift + np.arange(ends[-1])].tobytes()[:-1]


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> WordEndBpe:
    """The encoder for a vocabulary file, built once in each Python worker."""
    return WordEndBpe(path)


def encode_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token ids and decoded text of every document.

    Returns ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded``.
    NULL or empty text gives no ids and an empty decoded text; repeated rows are encoded
    each; other columns of ``documents`` are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(vocabulary_path)
        for batch in pieces(batches):
            ids = [coder.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([coder.decode(i).decode() for i in ids])], ["doc_id", "ids", "decoded"])

    return map_batches(texts_of(documents, "doc_id"), run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def encoding_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of its decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(vocabulary_path)
        for batch in pieces(batches):
            ids = [coder.encode(t) for t in batch.column("text").to_pylist()]
            digests = [pa.array([hashlib.sha256(x).hexdigest() for x in data], pa.string()) for data in (ids, map(coder.decode, ids))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), *digests], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(texts_of(documents, "doc_id"), run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
