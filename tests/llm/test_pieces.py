"""Encoding against the SentencePiece library, with a public model and a small hand-written one."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from screenlab.llm.pieces import PieceModel, encode_texts, encoding_report

RANDOM = random.Random(11)
ODD = [None, "", " ", " \n", "\n a \n\n b ", "  two  spaces ", "tabs\tand\nlines\r\n\n", "Ünïcode 中文 \U0001f600\U0001f600 ß", "a" * 5000, "\0", "-- == ((( 12345 ''''", "    x = y"]


@pytest.fixture(scope="module")
def merge_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """A vocabulary written by hand, not trained."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = False
    for name, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        model.pieces.add(piece=name, type=kind, score=0.0)
    for i, piece in enumerate(["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab", "bca"]):
        model.pieces.add(piece=piece, type=1, score=-2.0 - ((i * 7) % 5) * 0.37 - i * 0.011)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def syllables(n):
    word = lambda: "".join(RANDOM.choices(["th", "er", "ing", "Tion", "é", "queue", "ß", "en", ",", "the", "s"], k=RANDOM.randrange(1, 7)))
    return " ".join(word() for _ in range(n))


def test_merge_model_gives_the_library_ids(documents, merge_model):
    texts = [*ODD, *(syllables(200) for _ in range(40))]
    library = sentencepiece.SentencePieceProcessor(model_file=merge_model)
    rows = encoding_report(documents(texts), merge_model).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert row.tokens == library.encode(text or ""), text
        assert row.round_trip and row.n_tokens == len(row.tokens)


def test_unigram_model_gives_the_library_ids(unigram_model):
    library = sentencepiece.SentencePieceProcessor(model_file=unigram_model)
    model = PieceModel.load(unigram_model)
    words = sorted({"▁" + "".join(RANDOM.choices("aabbccx", k=RANDOM.randrange(1, 12))) for _ in range(500)})
    assert model.encode_words(words) == [library.encode(w[1:]) for w in words]


def test_mark_in_a_text_extra_columns_and_empty_tables(documents, merge_model):
    docs = documents(["a▁b", "a b"]).selectExpr("*", "1 tokens", "2 decoded")
    assert [r.round_trip for r in encoding_report(docs, merge_model).orderBy("doc_id").collect()] == [False, True]
    assert encode_texts(docs, merge_model).columns == docs.columns
    assert encoding_report(docs.limit(0), merge_model).count() == 0


def test_report_encodes_each_text_once(documents, merge_model):
    plan = encoding_report(documents(["a"]), merge_model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count("encode(") == 1


def test_long_texts_decode_over_several_steps(documents, merge_model, monkeypatch):
    monkeypatch.setattr("screenlab.llm.pieces.DECODED", 7)
    rows = encoding_report(documents([*ODD, syllables(50)]), merge_model).collect()
    assert all(r["round_trip"] for r in rows)
