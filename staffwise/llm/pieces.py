"""Exact encoding and decoding with a merge-type SentencePiece vocabulary.

Encoding looks for the one sequence of pieces that merging would end with. An
Aho-Corasick automaton lists the pieces that start at each position. From left
to right the longest one is tried first; it fits if merging it together with its
left neighbour gives just these two pieces again. Where nothing fits, the
position is marked as failed in a bitfield and the piece before it is shortened.
A sequence in which every neighbouring pair fits is the result of merging, so
the answer is exact, and marked positions are never tried twice.

Pieces never run across the start of a word or a character that no piece holds,
so texts are cut there and words seen before come from a bounded store.

Defined results: a null or empty text has the begin and end ids alone and decodes
to an empty text; characters without a piece become byte pieces.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.frames import documents, id_and_text

SPACE = "▁"
#: Words and neighbouring pairs that a task remembers before it starts afresh.
REMEMBERED = 200_000


class Vocabulary:
    """The pieces of a model file with their merge scores, ready to be sent to tasks."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in ids
                       if i not in special and not model.is_byte(i) and not model.is_unused(i)}
        self.outputs = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            self.outputs[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.outputs[i] = bytes([value])
        self.outputs[self.unknown] = " ⁇ ".encode()


class Codec:
    """Encodes and decodes with one vocabulary; made once in every worker."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece, (i, _) in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), i, piece))
        self.automaton.make_automaton()
        self.characters = {c for piece in vocabulary.pieces for c in piece}
        self.packed = [i.to_bytes(4, "little") for i in range(len(vocabulary.outputs))]
        self.fits_after: dict[tuple[str, str], bool] = {}
        self.beginnings: dict[int, list[tuple[int, int, str]]] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.cut = self._word_pattern()
        sizes = np.array([len(x) for x in vocabulary.outputs])
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.output = np.frombuffer(b"".join(vocabulary.outputs), np.uint8)

    def forget(self) -> None:
        """Drop remembered words and pairs, so an idle worker holds little memory."""
        self.words, self.older_words, self.fits_after = {}, {}, {}

    def _word_pattern(self) -> re.Pattern:
        """Cuts texts where no piece can reach across."""
        if any(SPACE in p.lstrip(SPACE) for p in self.vocabulary.pieces):
            return re.compile(r"(?s).+")
        if "\n" in self.characters:
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none is left."""
        parts, pieces = list(text), self.vocabulary.pieces
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = pieces.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or found[1] > best):
                    best, at = found[1], i
            if best is None:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging ``left`` and ``right`` together leaves them as they are."""
        known = self.fits_after.get((left, right))
        if known is None:
            if len(self.fits_after) >= REMEMBERED:
                self.fits_after.clear()
            known = self.merged(left + right) == ([left, right] if left else [right])
            self.fits_after[left, right] = known
        return known

    def choices(self, match: tuple[int, int, str]) -> list[tuple[int, int, str]]:
        """The pieces that ``match`` begins with, itself included, from short to long."""
        known = self.beginnings.get(match[1])
        if known is None:
            pieces = self.vocabulary.pieces
            known = [(k, pieces[match[2][:k]][0], match[2][:k]) for k in range(1, match[0] + 1) if match[2][:k] in pieces]
            self.beginnings[match[1]] = known
        return known

    def encode_known(self, text: str) -> list[int]:
        """Ids of a text made of characters that the vocabulary holds."""
        whole = self.vocabulary.pieces.get(text)
        if whole is not None and self.fits("", text):
            return [whole[0]]
        n = len(text)
        longest: list = [None] * n
        for end, match in self.automaton.iter(text):
            longest[end + 1 - match[0]] = match  # ends ascend, so the longest comes last
        failed = bytearray(n + 1)
        taken: list[tuple[int, int, str]] = []
        choices = self.choices(longest[0])
        tries = [(choices, len(choices))]
        at = 0
        while at < n:
            left = taken[-1][2] if taken else ""
            choices, k = tries[-1]
            while k:
                k -= 1
                match = choices[k]
                if not failed[at + match[0]] and self.fits(left, match[2]):
                    break
            else:
                # No piece fits here: shorten the one before.
                failed[at] = 1
                tries.pop()
                at -= taken.pop()[0]
                continue
            tries[-1] = choices, k
            taken.append(match)
            at += match[0]
            if at < n:
                choices = self.choices(longest[at])
                tries.append((choices, len(choices)))
        return [match[1] for match in taken]

    def encode_word(self, word: str) -> bytes:
        """Little-endian ids of one word, characters without a piece as bytes."""
        if self.characters.issuperset(word):
            return b"".join([self.packed[i] for i in self.encode_known(word)])
        ids: list[int] = []
        run = 0
        for i, c in enumerate(word):
            if c not in self.characters:
                ids += self.encode_known(word[run:i]) if run < i else []
                ids += [self.vocabulary.bytes.get(b, self.vocabulary.unknown) for b in c.encode()]
                run = i + 1
        ids += self.encode_known(word[run:]) if run < len(word) else []
        return b"".join([self.packed[i] for i in ids])

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids with begin and end."""
        if len(self.words) > REMEMBERED:
            self.words, self.older_words = {}, self.words
        words, older = self.words, self.older_words
        parts = [self.packed[self.vocabulary.begin]]
        if text:
            for word in self.cut.findall(SPACE + text.replace(" ", SPACE)):
                ids = words.get(word)
                if ids is None:
                    ids = older.get(word) or self.encode_word(word)
                    if len(word) < 64:
                        words[word] = ids
                parts.append(ids)
        parts.append(self.packed[self.vocabulary.end])
        return b"".join(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ``ids``: pieces in a row, without the space put before the text."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        out = self.output[np.arange(total) + np.repeat(self.starts[ids] - (ends - sizes), sizes)].tobytes()
        return out[1:] if out[:1] == b" " else out


_codecs: dict[str, Codec] = {}


def codec_of(name: str, vocabulary: Vocabulary) -> Codec:
    """The worker's codec for a vocabulary, built once and kept from task to task."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = Codec(vocabulary)
    return _codecs[name]


def encode_documents(docs: DataFrame, model_file: str, keep_text: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256, and with
    ``keep_text`` also the ids and the decoded text.
    """
    vocabulary = Vocabulary(model_file)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if keep_text else ""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model_file, vocabulary)
        for batch in batches:
            counts, ids_hash, text_hash, ids, texts = [], [], [], [], []
            for text in batch.column("text"):
                packed = codec.encode(text.as_py() or "")
                numbers = np.frombuffer(packed, "<u4")
                decoded = codec.decode(numbers)
                counts.append(len(numbers))
                ids_hash.append(hashlib.sha256(packed).hexdigest())
                text_hash.append(hashlib.sha256(decoded).hexdigest())
                if keep_text:
                    ids.append(numbers.astype(np.int32))
                    texts.append(decoded.decode("utf-8", "replace"))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())]
            columns += [pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())] if keep_text else []
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])
        codec.forget()

    return id_and_text(docs).mapInArrow(encoded, schema)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(documents(spark, data_dir), model_file, keep_text=False)
