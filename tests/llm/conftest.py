"""Fixtures that load the same vocabulary with this library and with the reference ``tokenizers`` package."""

import os

import pytest
from tokenizers import Tokenizer

from reviewlake.llm import recipes
from reviewlake.llm.bpe_vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return recipes.vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], recipes.VOCABULARY_FILE)
    )
