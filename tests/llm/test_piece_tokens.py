"""Token ids with source spans against the sentencepiece library. All texts are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer
from sentencepiece import sentencepiece_model_pb2 as protocol

from tessera.llm import piece_tokens

TEXTS = [None, "", " ", "a", " two  words ", "line\nbreak\t", "漢字 ｶﾞ é", "▁mark ▁ ", "\0", "x" * 5000, "日本語" * 300,
         "one two  three " * 40, "same", "same"]


@pytest.fixture(scope="module")
def model():
    return piece_tokens.read_model()


def test_ids_and_text(spark, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    found = piece_tokens.encode(docs, model)
    rows = found.withColumn("back", piece_tokens.decoded(F.col("ids"), model)).collect()
    library = piece_tokens.encoder(model).processor
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        ids, starts, ends = (np.frombuffer(row[c], "<u4").tolist() for c in ("ids", "starts", "ends"))
        wanted = library.encode(text, add_bos=True, add_eos=True)
        assert ids == wanted and row["back"] == library.decode(wanted)
        raw = text.encode()
        for piece, start, end in zip(ids[1:-1], starts[1:-1], ends[1:-1], strict=True):
            name = library.id_to_piece(piece)
            if not library.is_byte(piece) and start < end:
                assert raw[start:end].decode().replace(" ", "▁") == name[len(name) - len(raw[start:end].decode()):]
        covered = {b for start, end in zip(starts, ends, strict=True) for b in range(start, end)}
        assert starts[-1] == ends[-1] == len(raw) and covered == set(range(len(raw)))


def test_slices_of_a_long_text_change_nothing(model):
    pieces = piece_tokens.encoder(model)
    text = " ".join(random.Random(2).choices(["word", "", "▁", "é", "\n", "longer-word", "漢"], k=3000))
    parts = pieces.slices(text, 50)
    assert len(parts) > 20 and " ".join(parts) == text
    assert [i for p in parts for i in pieces.processor.encode(p)] == pieces.processor.encode(text)


def test_normalisation_by_a_compiled_map():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    mine = piece_tokens.Normaliser(protocol.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    chance = random.Random(1)
    for _ in range(500):
        text = "".join(chance.choices("ab  ｶﾞ①㍿ﬁé\t\n　漢한ệハﾟ́", k=chance.randint(0, 12)))
        wanted, places = library.Normalize(text, with_offsets=True)
        out, first, _ = mine(text.encode())
        assert bytes(out).decode() == wanted
        starts = first[(out & 0xC0) != 0x80]
        # The library lets the added mark start where the text's first kept character does.
        assert [len(text.encode()[:s].decode()) for s in starts[1:]] == places[1:len(starts)]


def test_empty_table(spark, model):
    assert piece_tokens.encode(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
