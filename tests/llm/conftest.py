import struct

import pytest
from tokenizers import Tokenizer

from trialhouse.llm.queries import training_vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return training_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that uses ``tokenizers`` directly and packs token ids as bytes."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    def encode(text: str | None) -> bytes:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    return encode
