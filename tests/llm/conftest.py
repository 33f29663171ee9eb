import os
import random

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Made up for the tests: odd white space, special strings, long and empty texts, repeats."""
    rng = random.Random(5)
    mixed = ["".join(rng.choices(" \n\tab'é \x1c1.s<,ÀḰ\xa0漢", k=rng.randrange(1, 400))) for _ in range(60)]
    words = ["".join(rng.choices("abcdef", k=rng.randrange(1, 6))) for _ in range(60)]
    prose = [" ".join(rng.choices(words, k=rng.randrange(1, 300))) for _ in range(60)]
    return [None, "", " ", "\n\n", "a<|endoftext|>b  c <|endoftext|>", "it's 're ''s", "Same Line Here\n same line here \nx",
            "x" * 20_000, " ".join(prose * 3), *mixed, *prose, *prose[:9], None, ""]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with an own column and a null in every column."""
    rows = [(i * 7 % 1009, t, None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens string")
    return docs.repartition(5, F.col("doc_id"))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, n_tokens string")
