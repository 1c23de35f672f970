"""Language identification by cross-parsing.

For every language, labelled text is turned into a suffix automaton, which
accepts exactly the strings that occur in that text. A new text is parsed into
the longest phrases that the automaton knows; the language that needs the
fewest phrases, weighted by the size of its automaton's text, wins. Texts are
parsed whole, many side by side, one symbol at a time.

Defined results: a null text and a text without any letter are ``und`` with
score 0; ties go to the alphabetically first language; without labelled text
everything is ``und``; repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import blocks
from staffwise.llm.frames import documents, id_remainder

#: Symbols of labelled text behind each automaton, documents they come from, and the
#: passages that each document gives, spread over its whole length.
SAMPLE_SYMBOLS = 16_000
SAMPLE_DOCUMENTS = 200
PASSAGES = 4
#: A long text is parsed in lanes of this many symbols; a lane starts a new phrase.
LANE = 1024
SYMBOLS = 64
ENDED = 1 << 15


def _symbol_table() -> np.ndarray:
    """Bytes to symbols: 0 for anything but letters, 1-26 for ASCII letters in either
    case, the rest for the bytes of other characters (upper and lower case alike)."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 0xC0:
            table[b] = 60 + (b >> 4 & 3)
        elif b >= 0x80:
            table[b] = 28 + (b & 31)
        elif chr(b).isalpha():
            table[b] = (b | 32) - 96
    return table


SYMBOL_OF = _symbol_table()


def text_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the texts with runs of non-letters merged, and the new offsets."""
    symbols = SYMBOL_OF[data]
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    ends = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=ends[1:])
    return symbols[keep], ends[offsets]


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """The automaton's moves as a flat table: state * 64 + symbol gives the next state.

    Where a state has no move, the phrase has ended: the entry is marked with
    ``ENDED`` and leads to where the symbol leads from the start.
    """
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(moves), SYMBOLS), np.uint16)
    for c, to in moves[0].items():
        table[0, c] = to
    table[1:] = table[0] | ENDED
    table[0, [c for c in range(SYMBOLS) if c not in moves[0]]] = ENDED
    for state, row in enumerate(moves):
        if state and row:
            table[state, list(row)] = list(row.values())
    return table.ravel()


def phrase_counts(symbols: np.ndarray, offsets: np.ndarray, automata: list[np.ndarray]) -> np.ndarray:
    """Phrases that each text needs in each automaton: texts by automata."""
    lengths = np.diff(offsets)
    lanes = -(-lengths // LANE)
    text = np.repeat(np.arange(len(lengths)), lanes)
    order_in_text = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    start = offsets[text] + order_in_text * LANE
    size = np.minimum(LANE, offsets[text + 1] - start)
    longest_first = np.argsort(-size, kind="stable")
    text, start, size = text[longest_first], start[longest_first], size[longest_first]
    counts = np.zeros((len(lengths), len(automata)))
    if not len(text):
        return counts
    active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
    states = [np.zeros(len(text), np.int32) for _ in automata]
    found = [np.ones(len(text), np.int32) for _ in automata]
    for step, n in enumerate(active.tolist()):
        now = symbols[start[:n] + step].astype(np.int32)
        for moves, state, phrases in zip(automata, states, found, strict=True):
            to = moves[(state[:n] << 6) + now]
            phrases[:n] += to >> 15
            state[:n] = to & (ENDED - 1)
    for k, phrases in enumerate(found):
        counts[:, k] = np.bincount(text, weights=phrases, minlength=len(lengths))
    return counts


def learn(labelled: DataFrame) -> dict[str, tuple[np.ndarray, int]]:
    """An automaton and its text's size for each language in ``labelled`` (text, lang, doc_id).

    About ``SAMPLE_DOCUMENTS`` documents per language are picked by a hash of their id.
    Each gives an equal share of up to ``SAMPLE_SYMBOLS`` in all: one passage from a place
    chosen by hash in each of ``PASSAGES`` equal stretches of its text, so that no opening
    or ending that texts have in common stands for the whole.
    """
    rows = labelled.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))

    def chance(*salt: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", *salt), F.lit(1_000_003)) / 1_000_003.0

    picked = rows.join(F.broadcast(sizes), "lang").where(chance() * F.col("n") < SAMPLE_DOCUMENTS)
    # Runs of non-letters count as one symbol, so twice the characters are enough.
    width = 2 * F.ceil(SAMPLE_SYMBOLS / PASSAGES / F.least("n", F.lit(SAMPLE_DOCUMENTS)))
    room = F.greatest(F.length("text") - width, F.lit(0))
    places = [F.floor((i + chance(F.lit(i))) / PASSAGES * room) + 1 for i in range(PASSAGES)]
    passages = F.when(F.length("text") <= PASSAGES * width, F.array("text")).otherwise(
        F.array(*[F.substring("text", place, width) for place in places]))
    texts: dict[str, list[list[str]]] = {}
    for r in sorted(picked.select("lang", passages.alias("passages")).collect()):
        texts.setdefault(r.lang, []).append(r.passages)
    out = {}
    for lang, some in sorted(texts.items()):
        parts, share = [], max(20, -(-SAMPLE_SYMBOLS // len(some)))
        for passages in some:
            for text in passages:
                data = np.frombuffer(text.encode(), np.uint8)
                parts.append(text_symbols(data, np.array([0, len(data)]))[0][: -(-share // len(passages))])
        symbols = np.concatenate(parts)[:SAMPLE_SYMBOLS].tolist()
        if any(symbols):
            out[lang] = suffix_automaton(symbols), len(symbols)
    return out


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letters = blocks.per_text((SYMBOL_OF[data] > 0) & (data < 0x80), offsets) > 0
    for i in np.flatnonzero(~ascii_letters):
        part = data[offsets[i]: offsets[i + 1]]
        if len(part) and part.max() >= 0x80:
            ascii_letters[i] = any(map(str.isalpha, part.tobytes().decode("utf-8", "replace")))
    return ascii_letters


def identify(docs: DataFrame, languages: dict[str, tuple[np.ndarray, int]]) -> DataFrame:
    """The language of each whole text and the winner's share of the evidence."""
    names = np.array([*languages, "und"], dtype=object)
    automata = [a for a, _ in languages.values()]
    nats = np.log([max(2, n) for _, n in languages.values()])

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = blocks.column_arrays(batch.column("text"))
            best, score = np.full(batch.num_rows, len(automata)), np.zeros(batch.num_rows)
            a = 0
            while a < batch.num_rows and automata:
                b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + 4 * blocks.BLOCK_BYTES)))
                b = min(b, batch.num_rows)
                part, offs = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
                cost = phrase_counts(*text_symbols(part, offs), automata) * nats
                cost -= cost.min(axis=1, keepdims=True)
                known = _has_letter(part, offs)
                best[a:b] = np.where(known, cost.argmin(axis=1), len(automata))
                score[a:b] = np.where(known, 1 / np.exp(-np.minimum(cost, 700)).sum(axis=1), 0.0)
                a = b
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(answers, "doc_id long, lang_pred string, score double")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one quarter of the ids is held out from learning."""
    docs = documents(spark, data_dir)
    languages = learn(docs.where(id_remainder(4) != 2))
    return identify(docs, languages).select("doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")
