import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
