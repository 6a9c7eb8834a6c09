import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import collect_by_id, create_docs_df, create_docs_from_texts
from tests.support import to_multiset, collect_tuples
from triplemill.llm import queries
from triplemill.llm.piece_model import DEFAULT_MODEL, load_model
from triplemill.llm.pieces import decode, encode
from triplemill.llm.suffix_array import Patterns


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(path, scores, kind=1):
    """Write a minimal SentencePiece model containing ``<unk>`` and pieces of type ``kind`` with the given scores."""
    entries = [
        ("<unk>", 0, 2),
        *((piece, score, kind) for piece, score in scores.items()),
    ]
    pieces = (
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    )
    path.write_bytes(
        b"".join(encode_protobuf_field(1, piece) for piece in pieces)
        + encode_protobuf_field(3, encode_protobuf_field(1, b"identity"))
    )
    return str(path)


@settings(deadline=None)
@given(
    st.lists(st.text("a\0é", max_size=30)),
    st.lists(st.text("a\0é", min_size=1, max_size=12), min_size=1),
)
def test_suffix_array_finds_all_occurrences(strings, patterns):
    text = b"".join(string.encode() + b"\xff" for string in strings)
    patterns = [
        pattern.encode()
        for pattern in (*patterns, *(string[2:] for string in strings if string[2:]))
    ]
    expected = [
        (i, n)
        for n, pattern in enumerate(patterns)
        for i in range(len(text))
        if text.startswith(pattern, i)
    ]
    assert to_multiset(
        zip(*Patterns(patterns).occurrences(np.frombuffer(text, np.uint8)))
    ) == to_multiset(expected)


def test_bpe_ids_match_sentencepiece(spark, model, processor):
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, processor.vocab_size())
    ]
    texts = [
        "",
        " ",
        "a▁b",
        "  two  spaces ",
        "\0\t\r\n",
        "<s> <0x41> <unk>",
        "今日は雨 🦩𐍈",
        "ab" * 5000,
        " ".join(pieces),
    ]
    texts += [
        f"x{character * count}y" for character in " -=.*a" for count in range(1, 40)
    ]
    texts += [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, None])], k=30))
        for _ in range(2000)
    ]
    texts.append("many words follow " * 300_000)
    actual = collect_by_id(
        encode(create_docs_from_texts(spark, texts), model).withColumn(
            "decoded", decode(F.col("ids"), model)
        )
    )
    for doc_id, (text, ids) in enumerate(
        zip(texts, processor.encode(texts, num_threads=1))
    ):
        expected = (doc_id, ids, len(ids), "▁" not in text, text.replace("▁", " "))
        assert tuple(actual[doc_id].values()) == expected


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    pieces = sorted(
        {
            *"▁abé",
            *("".join(rng.choices("▁abé", k=rng.randrange(2, 5))) for _ in range(60)),
        }
    )
    scores = {piece: -rng.randrange(512, 4096) / 512 for piece in pieces}
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    texts = [
        "".join(rng.choices("aabbéé  ?雨", k=rng.randrange(40))) for _ in range(300)
    ]
    actual = collect_by_id(
        encode(create_docs_from_texts(spark, texts), load_model(path))
    )
    assert [actual[i]["ids"] for i in range(len(texts))] == SentencePieceProcessor(
        model_file=path
    ).encode(texts)


def test_load_model_rejects_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        load_model(
            write_unigram_model(tmp_path / "marked.model", {"[MASK]": 0}, kind=4)
        )


def test_decodes_control_unknown_and_byte_ids(spark, model, processor):
    hello_ids = processor.encode("hello")
    id_sequences = [
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [3 + 0x20, *hello_ids],
        [3 + 0xFF],
        [2],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [-1, None, 10**6]]], "ids array<int>"
    )
    expected = [*map(processor.decode, id_sequences), None, processor.decode([0, 0, 0])]
    assert [
        text for (text,) in collect_tuples(ids_df.select(decode(F.col("ids"), model)))
    ] == expected


def test_encode_handles_edge_case_rows(spark, model):
    result_df = encode(
        create_docs_df(
            spark, [(1, None), (2, ""), (None, "a"), (None, "a")]
        ).repartition(4),
        model,
    ).drop("ids")
    assert to_multiset(result_df) == {
        (1, None, None): 1,
        (2, 0, True): 1,
        (None, 1, True): 2,
    }
    assert encode(create_docs_df(spark, []), model).count() == 0


def test_job_matches_sentencepiece(spark, small_data, texts, processor):
    actual = collect_by_id(queries.piece_ids(spark, small_data))
    assert {i: (row["ids"], row["round_trips"]) for i, row in actual.items()} == {
        i: (processor.encode(text), True) for i, text in texts.items()
    }
