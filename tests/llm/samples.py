"""Made-up texts for the tests: random words with copies, edits, shared lines and odd rows."""

import random

ODD_TEXTS = [None, "", " \n\t ", "\n\n\n\n", "one", "One ONE one", "a b c d", "é è 日本 語", "🎉🎉", "'s don't",
             "x" * 3000, "same line\nsame line\nsame line\nsame line\nsame line", "12 34\r\n\x0b\x0c56"]


def words(rng: random.Random, n: int, alphabet: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n)]


def near_copies(seed: int = 1, families: int = 12, members: int = 8) -> list[str]:
    """Families of texts of many lengths; members differ in a few words, some not at all."""
    rng = random.Random(seed)
    out = []
    for family in range(families):
        base = words(rng, rng.choice([3, 7, 12, 40, 90, 250, 700]))
        for _ in range(members):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 25))):
                own[rng.randrange(len(own))] = "".join(rng.choices("klmno", k=5))
            out.append(" ".join(own))
    return out


def table(spark, texts, start: int = 0):
    """Documents with ids, and extra columns whose names clash with those of results."""
    rows = [(start + i, text, "en", "kept", 1.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, node string, score double")
