import pytest
from tokenizers import Tokenizer

from purser.llm.queries import load_bpe_vocabulary


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that tokenizes a whole text directly to get reference token IDs."""
    tokenizer = Tokenizer.from_str(load_bpe_vocabulary(end_id=0).definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
