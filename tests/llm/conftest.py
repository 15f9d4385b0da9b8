import random

import pytest

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan".split()


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "er", "ing"]) for _ in range(words))


def edited(text, seed, changes):
    """``text`` with some words replaced."""
    pick, words = random.Random(seed), text.split(" ")
    for at in pick.sample(range(len(words)), changes):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)


def made_up_texts():
    """Invented documents: copies, near copies, shared lines and passages, and odd rows."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [base, base, *(edited(base, k, 1 + k % 6) for k in range(12)), base.upper()]
    texts += [f"{prose(20 + k, 30)}\n{passage}\n  {passage.title()}\t\n{prose(40 + k, 9)}" for k in range(7)]
    texts += [prose(60 + k, 50 + k) for k in range(8)]
    texts += [None, "", " \n\t", "one", "two words", "a" * 900, "é" * 450, prose(90, 9000), "x\n\n\ny"]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The made-up documents with columns named like those of results."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "x", -1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component_id string, n_lines int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_file():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
