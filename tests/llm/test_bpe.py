"""Test that the SentencePiece model matches tiktoken's token IDs and that decoding restores the input bytes."""

import unicodedata
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import lit

from tabfit.llm import bpe
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, make_sentence

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def test_model_uses_rank_as_id_and_negative_rank_as_score(codec):
    model = sentencepiece.SentencePieceProcessor(model_proto=codec.model)
    rank = codec.tokens.index(b"ing").as_py()
    assert (model.id_to_piece(rank), model.get_score(rank)) == ("ing", -rank)


def test_encoding_matches_tiktoken_for_random_edge_case_strings(
    codec, tiktoken_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 50_000)
    rng = Random(1)
    alphabet = [
        *"    \n\t'sdta1.é日\x00\x1c\x85  ▁Ȁ",
        "\U0001f697",
        "'ll",
        "<unk>",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2_000)
        ]
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(tiktoken_ids, texts))
        assert codec.decode(ids[5:]).to_pylist() == [
            text.encode() for text in texts[5:]
        ]


def test_encoding_matches_tiktoken_for_assigned_unicode_characters(codec, tiktoken_ids):
    characters = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs", "Lo")
    ]
    texts = [f"a{c}'s 1{c} {c}." for c in characters]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(tiktoken_ids, texts))


def test_ties_merge_leftmost_and_exact_token_matches_skip_merging():
    codec = bpe.BytePairCodec([*SINGLE_BYTES, b"aa", b"xyz"])
    assert codec.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist() == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", ""], [" "]])
def test_encodes_empty_null_and_blank_batches(texts):
    ids = bpe.BytePairCodec(SINGLE_BYTES).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [list((text or "").encode()) for text in texts]


def test_rejects_invalid_vocabulary(tmp_path):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.BytePairCodec(SINGLE_BYTES[1:])
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        bpe.BytePairCodec.from_ranks(str(tmp_path / "ranks"))


def test_edge_case_documents_round_trip(spark, codec, tiktoken_ids):
    texts = [*EDGE_CASE_TEXTS, make_sentence(Random(2), 200_000), "ab" * 5_000]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    docs = make_corpus(spark, rows, "token_ids", "decoded", "n_tokens", "other")
    actual = bpe.count_tokens(
        bpe.decode(bpe.encode(docs, codec), codec), codec
    ).collect()
    assert [(row.doc_id, row.text, row.other) for row in actual] == [
        (*row, "mine") for row in rows
    ]
    for row in actual:
        assert row.token_ids == tiktoken_ids(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_handles_empty_input_null_token_ids_and_invalid_utf8(spark, codec):
    assert bpe.decode(bpe.encode(make_corpus(spark, []), codec), codec).isEmpty()
    invalid_utf8_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    ids = bpe.encode(invalid_utf8_df, codec).selectExpr(
        "explode(array(token_ids, NULL, array(NULL))) AS token_ids"
    )
    assert [row.decoded for row in bpe.decode(ids.coalesce(1), codec).collect()] == [
        "a�".encode(),
        b"",
        b"",
    ]
