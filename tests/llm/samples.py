"""Synthetic text generators and DataFrame assertion helpers for the tests."""

from collections import Counter
from random import Random

SYLLABLES = "ka", "lo", "mi", "ré", "Su", "ta", "vü", "ne", "pa", "to", "漢"


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_edge_case_rows(rng: Random) -> list[tuple]:
    """Generate (doc_id, text) rows that cover edge cases.

    Includes exact and near duplicates, shared lines and passages, periodic, empty and long texts,
    and null and duplicate IDs.
    """
    footer = generate_text(rng, 12)
    passage = generate_text(rng, 120)
    original = generate_text(rng, 200)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(20)]
    footer_variants = footer, f" {footer}\t", footer.replace("a", "A")
    texts += [
        f"{generate_text(rng, 30)}\n{line}\n\n{line}" for line in footer_variants * 3
    ]
    texts += [
        f"{generate_text(rng, 40)} {passage}\r\n{generate_text(rng, 9)}"
        for _ in range(6)
    ]
    texts += [original] * 6 + [
        apply_random_edits(rng, original, n_edits)
        for n_edits in (1, 1, 2, 3, 4, 5, 6, 30)
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "\n",
        "one",
        "one",
        "a\0b c\xa0d",
        "é" * 700,
        "ab " * 400,
        "x" * 401,
        "y" * 400,
    ]
    texts += [f"{generate_text(rng, 30_000)} {passage}"]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 90)
    id_edge_cases = [
        (None, passage),
        (None, footer),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (900, original),
        (900, generate_text(rng, 50)),
    ]
    return [*enumerate(texts), *id_edge_cases]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, text STRING")


def body(text: str | None) -> bytes:
    return (text or "").encode()


def assert_rows(df, expected) -> None:
    actual_counts = Counter(map(tuple, df.collect()))
    expected_counts = Counter(map(tuple, expected))
    assert (
        actual_counts == expected_counts
    ), f"{list(actual_counts - expected_counts)!s:.600}\n!=\n{list(expected_counts - actual_counts)!s:.600}"
