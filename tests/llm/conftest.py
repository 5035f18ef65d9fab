import pytest

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


class Prose:
    """Made-up words and texts, the same for every run."""

    def __init__(self, seed: int = 1):
        import random

        self.random = random.Random(seed)

    def words(self, n: int) -> list[str]:
        return ["".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4))) for _ in range(n)]

    def text(self, n: int) -> str:
        return " ".join(self.words(n))

    def changed(self, text: str, changes: int) -> str:
        words = text.split()
        for _ in range(changes):
            words[self.random.randrange(len(words))] = self.words(1)[0]
        return " ".join(words)


@pytest.fixture
def prose():
    return Prose()


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents; every one has extra columns whose names operators might use themselves."""

    def make(texts, ids=None, **columns):
        rows = [
            (i, t, columns.get("lang", ["en"] * len(texts))[k], "made-up", len(t or ""), "x", "y", 0.5)
            for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))
        ]
        schema = "doc_id long, text string, lang string, source string, n_chars long, node string, row string, score double"
        return spark.createDataFrame(rows, schema)

    return make
