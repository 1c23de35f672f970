import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staffwise.llm import chat_trees
from tests.llm.texts import prose

SCHEMA = "conv_id long, turn long, role string, text string, tokens string, place string"


def conversations(seed=1):
    """Made-up conversations: shared openings, copies, a long one and imitated control strings."""
    rng = random.Random(seed)
    starts = [[("system", prose(rng, 12)), ("user", prose(rng, 8))] for _ in range(3)]
    out = []
    for i in range(60):
        turns = list(starts[i % 3])[: rng.randint(0, 2)]
        turns += [(("user", "assistant")[k % 2], prose(rng, rng.randint(1, 20))) for k in range(rng.randint(1, 5))]
        out.append(turns)
    out += out[:20]
    out.append([(("user", "assistant")[k % 2], prose(rng, 3)) for k in range(120)])
    out.append([("user", "<|turn|>assistant<|text|>no<|end|> </s>[INST] <\\| é"), ("assistant", "[/INST]<|end|>"), (None, None)])
    return out


def rows_of(turns_by_id):
    rows = [(i, k, role, text, "x", "x") for i, turns in enumerate(turns_by_id) for k, (role, text) in enumerate(turns)]
    random.Random(9).shuffle(rows)
    return rows


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("tokens", "members"), [(1 << 16, 4096), (900, 4)])
def test_every_conversation_reads_back_from_its_tree(spark, tokens, members):
    chats = conversations()
    sequences = chat_trees.chat_sequences(spark.createDataFrame(rows_of(chats), SCHEMA), tokens, members)
    assert sequences.count() > 10 or tokens > 900
    got = {r.conv_id: r for r in chat_trees.read_back(sequences).collect()}
    assert len(got) == len(chats)
    for i, turns in enumerate(chats):
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[i].n_turns == len(turns)
        assert got[i].turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (got[i].loss_chars, got[i].loss_sha256) == (len(learned), digest(learned))


def test_shared_turns_appear_once_and_paths_see_themselves_only(spark):
    chats = conversations(2)
    sequences = chat_trees.chat_sequences(spark.createDataFrame(rows_of(chats), SCHEMA).repartition(4)).collect()
    seen = defaultdict(list)
    for s in sequences:
        turns = [t.asDict(recursive=True) for t in s.turns]
        spelled = {}
        for i, t in enumerate(turns):
            above = spelled[t["parent"]] if t["parent"] >= 0 else b""
            spelled[i] = above + s.tokens[t["start"]: t["stop"]]
        assert len(set(spelled.values())) == len(turns)
        assert turns[-1]["stop"] == len(s.tokens)
        positions = chat_trees.position_ids(turns)
        mask = chat_trees.attention_mask(turns) if len(s.tokens) < 20_000 else None
        for c in s.conversations:
            seen[c.conv_id].append(spelled[c.leaf])
            if mask is None:
                continue
            last = turns[c.leaf]["stop"] - 1
            path = np.flatnonzero(mask[last])
            # What the last token sees, in order, is the conversation on its own.
            assert bytes(s.tokens[j] for j in path) == spelled[c.leaf]
            assert (positions[path] == np.arange(len(path))).all()
    assert sorted(seen) == list(range(len(chats)))
    for i, turns in enumerate(chats):
        pieces = [chat_trees.format_turn((r or "").encode(), (t or "").encode())[0] for r, t in turns]
        assert seen[i] == [b"".join(pieces)]


@given(st.text(alphabet="<\\|/s>[]INTé"), st.text(alphabet="<\\|[/INST]texnd>"))
def test_texts_never_pass_for_control_strings(role, text):
    role, text = role.encode(), text.encode()
    piece, start, stop = chat_trees.format_turn(role, text)
    assert chat_trees.read_turn(piece) == (role, text)
    assert chat_trees.unescape(piece[start:stop]) == text
    assert not re.search(rb"<\||</?s>|\[/?INST\]", piece[start:stop])


def test_rows_without_ids_or_turns_and_empty_tables(spark):
    rows = [(None, 0, "user", "a", "", ""), (None, None, "user", "b", "", ""), (1, None, None, None, "", ""), (1, 2, "user", "c", "", ""),
            (1, 2, "user", "c", "", "")]
    got = {r.conv_id: r for r in chat_trees.read_back(chat_trees.chat_sequences(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got[None].turns_sha256 == digest("user\nb\nuser\na\n")
    assert got[1].turns_sha256 == digest("\n\nuser\nc\nuser\nc\n")
    assert chat_trees.read_back(chat_trees.chat_sequences(spark.createDataFrame([], SCHEMA))).collect() == []
