import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from purser.llm import tokens
from purser.llm.queries import load_bpe_vocabulary
from purser.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCS, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "à",
    "7",
    "!",
    "😀",
    "<|endoftext|>",
]
UNICODE_WHITESPACE = ["\x85", "\xa0", "\u1680", "\u2003", "\u2029", "\u3000", "\x1c"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS + UNICODE_WHITESPACE), max_size=12
).map("".join)


def encode(vocabulary, texts):
    return [
        ids.tolist() for ids in vocabulary.encode(pa.array(["cut off", *texts])[1:])
    ]


def test_per_word_encoding_matches_full_text_encoding(plain_ids):
    vocabulary = load_bpe_vocabulary(end_id=7)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXT_STRATEGY | st.text(max_size=20), max_size=5))
    def check(texts):
        assert encode(vocabulary, texts) == [[*plain_ids(text), 7] for text in texts]

    check()


def test_word_cache_eviction_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    vocabulary = load_bpe_vocabulary(end_id=0)
    for text in (generate_text(seed, 400) for seed in range(4)):
        assert encode(vocabulary, [text]) == [[*plain_ids(text), 0]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [doc.text or "" for doc in EDGE_CASE_DOCS]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode(Vocabulary.from_file(path, 1), texts) == [
        [*encoding.ids, 1] for encoding in expected
    ]
