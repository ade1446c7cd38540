"""Made-up texts for the tests, and plain readings of what a word is."""

import random
import re

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def mixed(pieces, rows, longest=14, seed=3):
    """Texts put together from ``pieces`` at random, then a null, an empty and two equal texts."""
    pick = random.Random(seed)
    made = ["".join(pick.choice(pieces) for _ in range(pick.randint(0, longest))) for _ in range(rows)]
    return [*made, None, "", "same text", "same text"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
