import os
from pathlib import Path

import pytest

# Python workers import the library from the repository.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

#: Texts that every operator must accept, made up for the tests: null, empty, repeated and very long.
ODD = [(1, None), (2, ""), (3, "A b."), (3, "A b."), (4, "A b."), (5, "word " * 30_000), (6, " \n ")]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd rows, with extra columns named like those that operators add."""
    return spark.createDataFrame([(*row, None, 7, 7) for row in ODD], "doc_id long, text string, source string, shard int, block int")


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
