"""Documents made up for the tests: odd, empty, repeated and long ones."""

import random

SCHEMA = "doc_id bigint, text string, source string"
BLANKS = " \t\n\x0b\x0c\r"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgiklmnoprstu") for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents() -> list[tuple]:
    long = sentence(1, 400)
    near = long.split()
    near[7], near[200] = "changed", "again"
    texts = [
        None, "", " \n\t ", "one", "One", "a b", long, long, " ".join(near), long.upper(),
        sentence(2, 60) + "\nHome | About | Help | More\n" + sentence(3, 70),
        "x | y | z | v | w\n" * 30, "the the the the " * 40, "é ß\U0001f600 日本 \x85 \x1c end",
        sentence(4, 9) + "\n" + sentence(4, 9) + "\n\n" + sentence(5, 50), sentence(6, 30_000),
    ]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    return rows + [(None, long, "s"), (None, "no id", None), rows[6], rows[12]]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
