import os

import pytest

from reelhouse.llm import pieces, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "  a  b ", "it's they'll 'x'S\n\n don't", "a b  c", "漢字かな 12³ ½ é🙂", "<|endoftext|>a<|endoftext|>", "e" * 5000, "\x00\t</s><0x0A>"]


def test_counts_equal_the_tokenizer_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, path).collect()}
    library = tokenizers.Tokenizer.from_file(path)
    assert found == {k: len(library.encode(text or "", add_special_tokens=False).ids) for k, text in enumerate(TEXTS)}
    assert token_counts.count_tokens(rows.limit(0), path).count() == 0


def test_pieces_equal_the_library_and_decode_again(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = pieces.encode(rows, path)
    found = {r.doc_id: (r.pieces, r.again) for r in encoded.withColumn("again", pieces.decoded(encoded, path)).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert found == {k: (library.encode(text or ""), text or "") for k, text in enumerate(TEXTS)}
