import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir):
    return dict(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
