import random

import pytest

DOCS = "doc_id long, text string"


@pytest.fixture
def docs(spark):
    """A table of documents from a list of texts, numbered from 0."""
    return lambda texts: spark.createDataFrame(list(enumerate(texts)), DOCS)


@pytest.fixture
def corpus():
    """Made-up texts: random words, exact copies, copies with edits, and shared passages."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = prose(60), []
    for _ in range(40):
        text = prose(rng.randint(5, 200))
        texts += [text] * rng.choice((1, 1, 2, 5))
        for _ in range(rng.choice((0, 0, 3, 8))):
            edited = text.split()
            for _ in range(rng.randint(1, 6)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
        if rng.random() < 0.4:
            texts.append(f"{prose(30)}\n{passage} {prose(50)}")
    texts += [None, "", " \n\t ", "one", "two words", "x" * 500, "Der " * 900, prose(12000)]
    rng.shuffle(texts)
    return texts
