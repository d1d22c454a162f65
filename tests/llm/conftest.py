import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyfold.llm.queries import load_training_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return load_training_vocabulary(str(tokenizer_dir))


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a function that encodes a text into token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
