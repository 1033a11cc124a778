"""The corpus pipeline on odd rows and on a given table."""

import os

import pytest

import corpus_pipeline
from marketlake.llm.jobs import piece_model, read

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the piece model in TOKENIZER_DIR")


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stages_take_odd_rows(spark, odd_documents, no_documents, stage):
    _, run = stage
    for docs in (odd_documents, no_documents):
        out = run(spark, docs, "")
        assert set(docs.columns) <= set(out.columns)
        assert out.count() <= 3 * docs.count()


def test_whole_run(spark, small_root):
    assert os.path.exists(piece_model())
    out = corpus_pipeline.run(spark, small_root).collect()
    texts = {r.doc_id: r.text for r in read(spark, small_root, "documents").collect()}
    assert out and all(r.text == texts[r.doc_id] and r.restored for r in out)
    assert len({" ".join(r.text.split()) for r in out}) == len({r.doc_id for r in out})
