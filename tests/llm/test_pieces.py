"""Piece ids against the SentencePiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from marketlake.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the piece model in TOKENIZER_DIR")


def texts():
    pick = random.Random(4)
    letters = "abcdeinorst" * 3 + "ABCÉéßñ.,;:!?0123456789-_/\n\t  日本😀▁\x00"
    return [
        "", " ", "    ", "  two  spaces  ", "x" * 300, "-" * 70 + " " * 40 + "end", "</s> <0x41> <s>", "▁already▁marked",
        *("".join(pick.choices(letters, k=pick.randint(1, 200))) for _ in range(500)),
    ]


def test_ids_equal_those_of_the_library():
    model, own = SentencePieceProcessor(model_file=MODEL), pieces.read_pieces(MODEL)
    for text, ids in zip(texts(), pieces.encode(own, texts(), {})):
        assert ids.tolist() == model.encode(text), repr(text)
        assert pieces.decode(own, ids) == text.replace("▁", " ")


def test_long_texts_without_spaces():
    """Made-up rows of characters: many scripts write whole texts without a space."""
    model, own, pick = SentencePieceProcessor(model_file=MODEL), pieces.read_pieces(MODEL), random.Random(5)
    han = [chr(c) for c in range(0x4E00, 0x9FA6)]
    kana = [chr(c) for c in range(0x3041, 0x30FF)]
    thai = [chr(c) for c in range(0x0E01, 0x0E3B)]
    for letters in (han, kana + han[:500], thai, list("etaoinshrdlu"), ["=", "-"]):
        text = "".join(pick.choices(letters, k=5_000))
        assert pieces.encode(own, [text], {})[0].tolist() == model.encode(text)


def test_documents_keep_their_columns(odd_documents, no_documents):
    rows = pieces.encoded(odd_documents, MODEL)
    assert rows.columns == [*odd_documents.columns, "token_ids", "n_tokens", "restored"]
    found = {r.doc_id: r for r in rows.collect()}
    assert found[3].token_ids == [] and found[4].n_tokens == 0 and found[3].restored
    assert found[7].n_tokens > 30_000 and found[7].restored
    assert pieces.encoded(no_documents, MODEL).count() == 0
