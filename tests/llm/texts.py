"""Made-up documents for the text operators, odd rows included."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string, block string, live string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "en": "th ing er on at re st nd ou wh ly en".split(), "fr": "eau oi é ou ç ai tre ment eux la que ch".split(),
    "de": "sch ung ei ü ach keit pf ge ber st au ö".split(),
}


def lower(text):
    """Fold A-Z only."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, n, lang="en"):
    """Invented words of one language, in sentences and lines."""
    parts = SYLLABLES[lang]
    words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", "", ".", ",", ".\n"]) for w in words)


def documents(spark, texts, langs=None, sources=None, first=0):
    """A table with the columns of documents and some that clash with results."""
    rows = [
        (first + i, t, langs[i] if langs else "en", sources[i] if sources else f"src{i % 3}", len(t or ""), "x", "x", "x", "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=1):
    """Texts with copies, near copies, repeated lines, empty ones and a long one."""
    rng = random.Random(seed)
    base = [prose(rng, rng.randint(1, 200), rng.choice(list(SYLLABLES))) for _ in range(40)]
    changed = [re.sub(r"^\S+", "changed", t) for t in base[:12]]
    cut = [t[len(t) // 3:] + " tail " + prose(rng, 9) for t in base[12:20]]
    shared = prose(rng, 30)
    holding = [prose(rng, 15) + "\n" + shared + "\n" + prose(rng, 15) for _ in range(6)]
    odd = [None, "", " ", "\n\n", "a", "Ünï 漢字 😀 ab", "x" * 3000, "same line here\n" * 20, "\x00\x01 é"]
    return base + changed + cut + holding + base[:5] + odd + odd[:4] + [prose(rng, 8000)]
