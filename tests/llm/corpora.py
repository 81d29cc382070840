"""Synthetic test texts and single-machine reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from itertools import combinations

from hypothesis import strategies as st

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\ufffd,.'|#aéß«▁語한🙂",
    "  ",
    "The",
    "in",
    "'s",
    "42",
]
FRAGMENTS += ["<|endoftext|>", "</s>", "<unk>", "<0x41>"]
edge_case_text = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(
    "".join
)
edge_case_texts = st.lists(edge_case_text, min_size=1, max_size=8)


def random_text(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 9))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_SAMPLES = [
    None,
    "",
    " \n\t ",
    "x",
    "12 34 ...",
    "  Two  spaces,\r\nand\xa0others  ▁ here.\n\n",
    "Ünïcödé 語言 🙂🙂 \x00 <|endoftext|> </s> it's",
    "a" * 5000,
    " " * 300 + "indented",
    "語" * 400,
    random_text(450_000, "longer than a chunk"),
]


def make_documents_df(spark, rows, n_partitions=3):
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(
        n_partitions
    )


def has_same_rows(df, expected):
    return Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))


def split_words(text):
    return WORD.findall(text or "")


def shingles_of(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def min_ids_by_component(docs):
    """Return the minimum id in each (id, text) pair's connected component, linking at Jaccard similarity >= 0.75."""
    shingles = [
        shingles_of(text) if doc_id is not None else set() for doc_id, text in docs
    ]
    components = [{index} for index in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [min(docs[member][0] for member in component) for component in components]
