"""Small document tables that the tests make up, odd rows included."""

import random

DOC = "doc_id long, text string"


def odd_rows(seed: int = 7) -> list[tuple]:
    """Invented rows: null and empty texts, repeats, ties, a null ID, very long texts."""
    rng = random.Random(seed)
    words = ["river", "stone", "été", "größe", "3", "x1", "LICENSE", "the", "the", "of", "ỹ", "🙂", "don't"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long = text(9000)
    rows = [(1, None), (2, ""), (3, ""), (4, " "), (5, "a  b \n c "), (6, long), (7, long), (8, long + "!"), (9, "!" + long)]
    rows += [(10, "same"), (10, "same"), (10, "other"), (None, "same"), (11, "\x00 \x1c \x85 　 x")]
    rows += [(20 + i, text(rng.randrange(1, 400))) for i in range(40)]
    rows += [(60 + i, rows[20 + i % 5][1]) for i in range(10)]
    return rows
