"""Byte-pair ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import byte_pairs

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="needs the byte-level vocabulary in TOKENIZER_DIR")


def texts():
    pick = random.Random(6)
    letters = "abcdeinorst" * 3 + "ABCÉéßñ.,;:!?0123456789-_/\n\t  '日本😀\x00\x85　"
    return [
        "", " ", "   ", "  two  spaces  ", "we'll don't 'S", "x" * 5_000, "日本語" * 2_000, "ab" * 5_000 + "é",
        "<|endoftext|>", "end <|endoftext|>  <|endoftext|> start", "<|endof<|endoftext|>",
        *("".join(pick.choices(letters, k=pick.randint(1, 300))) for _ in range(1_000)),
    ]


def test_ids_and_texts_equal_those_of_the_library():
    library, pairs = Tokenizer.from_file(FILE), byte_pairs.read_byte_pairs(FILE)
    for text, ids in zip(texts(), byte_pairs.Encoder(pairs).encode(texts())):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    pick = random.Random(7)
    for _ in range(500):
        ids = [pick.randrange(len(pairs.tokens)) for _ in range(9)]
        assert byte_pairs.decode(pairs, ids) == library.decode(ids, skip_special_tokens=False)


def test_cuts_do_not_change_ids():
    pairs = byte_pairs.read_byte_pairs(FILE)
    for word in {word for text in texts() for word in byte_pairs.WORD.findall(text)}:
        [ids] = byte_pairs.encode_words(pairs, [word], {})
        assert np.frombuffer(ids, "<i4").tolist() == byte_pairs.merged(pairs, word.encode())


def test_documents_keep_their_columns(odd_documents, no_documents):
    rows = byte_pairs.decoded(byte_pairs.encoded(odd_documents, FILE), FILE)
    assert rows.columns == [*odd_documents.columns, "token_ids", "n_tokens", "ids_sha256", "decoded"]
    for row in rows.collect():
        assert row.decoded == (row.text or "") and row.n_tokens == len(row.token_ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(row.token_ids, "<u4").tobytes()).hexdigest()
    assert byte_pairs.encoded(rows, FILE).columns.count("token_ids") == 1
    assert byte_pairs.encoded(no_documents, FILE).count() == 0
