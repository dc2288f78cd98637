"""Small document tables made up for the tests, odd rows included."""

import random


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(count)]


def documents(spark, rows):
    """Rows (doc_id, text, lang, source), with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(*row, n) for n, row in enumerate(rows)], "doc_id long, text string, lang string, source string, kept int")


def odd_rows() -> list[tuple]:
    long = " ".join(words(1, 9_000))
    base = words(2, 120)
    near = [*base[:60], "changed", *base[61:]]
    return [
        (1, " ".join(base), "en", "b"),
        (2, " ".join(near), "en", "b"),
        (3, " ".join(base), None, "a"),
        (3, " ".join(base), None, "a"),
        (4, None, "en", None),
        (5, "", "de", "a"),
        (None, "no number here", "en", "a"),
        (6, long, "en", "a"),
        (7, " ".join(words(3, 200)) + "\n" + " ".join(base), "fr", "b"),
        (8, " \n\t\n", "fr", "c"),
        (9, "word " * 400, "fr", "c"),
        (10, "é漢😀 <|endoftext|> it's  fine\r\n", "es", "c"),
    ]
