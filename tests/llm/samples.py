"""Small corpora for the tests. All texts, hosts and credentials are made up."""

import random

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sta", "ver", "zo", "pi", "dan", "é", "qu"]
COMMON = ["the", "of", "and", "to", "in"]

# Extra columns whose names clash with result columns must not disturb any operator.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string"

ODD_TEXTS = [None, "", "  \n\t ", "one", "one", "One TWO three", "\n", "é" * 30, "x" * 5000, "a b c d e f g h " * 800]


def word(rng):
    return rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(2, 4)))


def prose(rng, n):
    return " ".join(word(rng) for _ in range(n))


def corpus(spark, texts, first=1):
    """A documents table of the given texts, in two sources and two languages."""
    rows = [
        (first + i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or ""), "?", "?") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def mixed_texts(seed=3):
    """Prose with exact and near copies, and odd texts."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(30, 120)) for _ in range(40)]
    texts += [edited(rng, t, rng.randint(1, 6)) for t in texts[:15] for _ in range(3)]
    texts += texts[5:10] * 2 + ODD_TEXTS
    rng.shuffle(texts)
    return texts
