import os
import random

import pytest
import sentencepiece

from eventide.llm.pieces import PieceTable, with_decoded_text, with_piece_ids
from tests.llm.samples import ODD, documents, texts


@pytest.fixture(scope="module")
def model():
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as f:
        return f.read()


def test_random_texts_are_encoded_as_by_the_library(model):
    table, library = PieceTable(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    pieces = [p for p in table.text if p]
    values = [t or "" for t in ODD + texts(100, 8)]
    for _ in range(3000):
        kind = rng.random()
        if kind < 0.4:
            values.append("".join(rng.choices("abeiont  ", k=rng.randint(1, 40))))
        elif kind < 0.7:
            values.append("".join(rng.choices(pieces, k=rng.randint(1, 8))))
        else:
            values.append("".join(rng.choices(["a", " ", "   ", "\n", "\t", "é", "\x00", "日", "🙂", "▁", "aa", "=", "-"],
                                              k=rng.randint(1, 60))))
    values += [" " * n for n in range(40)] + ["=" * 70, "a" * 999, "<s> </s> <unk> <0x41>"]
    got = table.encode_texts(values)
    assert got == library.encode(values)
    assert [table.decode(ids) for ids in got] == library.decode(got)


def test_any_ids_are_decoded_as_by_the_library(model):
    table, library = PieceTable(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    for _ in range(500):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(rng.randint(0, 6))]
        assert table.decode(ids) == library.decode(ids), ids


def test_tables_keep_rows_and_ids(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    values = texts(80, 2)
    docs = documents(spark, values).withColumnRenamed("lang", "piece_ids")
    encoded = with_piece_ids(docs.drop("piece_ids"), model, ["doc_id", "source"])
    rows = {r.doc_id: r for r in with_decoded_text(encoded, model, ["doc_id", "piece_ids"]).collect()}
    assert len(rows) == len(values)
    for r in docs.collect():
        assert rows[r.doc_id].piece_ids == library.encode(r.text or "")
        assert rows[r.doc_id].decoded == library.decode(library.encode(r.text or ""))
    assert with_piece_ids(documents(spark, []), model).collect() == []
    same = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [r.piece_ids for r in with_piece_ids(same, model).collect()] == [library.encode("a b")] * 2


def test_unsuitable_models_are_refused(model):
    from sentencepiece import sentencepiece_model_pb2
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec.trainer_spec.model_type = 1
    with pytest.raises(ValueError):
        PieceTable(spec.SerializeToString())
