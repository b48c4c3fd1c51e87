"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "spans hash content rank row place root circle tile kept shard slot ids word score label lines version shared "
    "host path rule verdict block part similarity leaking count"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "é ß 梦 🙂",
    "no break here",
    "\x00 \x00\x00",
    "a\x00 a",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    """Create a repartitioned DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = spark.createDataFrame(rows, schema).repartition(partitions)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of one to four syllables."""
    syllables = "ta ri mo en sché ul va ko pe ni or".split()

    def build_word(word_id):
        return syllables[word_id % 11] + (
            build_word(word_id // 11) if word_id >= 11 else ""
        )

    return [build_word(rng.randrange(vocabulary)) for _ in range(count)]


def generate_overlapping_docs(
    seed: int, num_docs: int, passage_words: int
) -> list[tuple[int, str | None]]:
    """Generate documents with shuffled ids from random words, slices of shared passages and repeated n-grams."""
    rng = random.Random(seed)
    passages = [generate_words(rng, 3 * passage_words) for _ in range(4)]

    def generate_segment():
        length = rng.randint(passage_words // 2, 2 * passage_words)
        kind = rng.random()
        if kind < 0.45:
            return generate_words(rng, length)
        if kind < 0.9:
            return rng.choice(passages)[rng.randrange(passage_words) :][:length]
        return (generate_words(rng, rng.randint(1, 4)) * length)[:length]

    texts = [
        " ".join(word for _ in range(rng.randint(1, 4)) for word in generate_segment())
        for _ in range(num_docs)
    ]
    texts += [*texts[:3], texts[0], texts[3].replace(" ", "\n\t"), *EDGE_CASE_TEXTS]
    ids = rng.sample(range(-50, 10 * len(texts)), len(texts) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    return list(zip(ids[::-1], texts))
