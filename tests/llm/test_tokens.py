"""Token files and piece ids against the libraries that define them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, texts

from textcite.llm import piece_codec, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_token_files_hold_every_document_in_id_order(spark, scratch_dir):
    from tokenizers import Tokenizer

    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = documents(spark).orderBy(F.col("doc_id").desc())
    manifest = token_files.write_token_files(docs, f"{scratch_dir}/out", file, 2)
    library, start, wanted = Tokenizer.from_file(file), 0, []
    for i, text in enumerate(texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        wanted.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_files.read_token_files(spark, f"{scratch_dir}/out")
    rows = found.select("doc_id", "start", F.octet_length("ids") / 4, F.crc32("ids")).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == wanted
    assert sum(r.n_tokens for r in manifest.collect()) == start


def test_random_texts_are_cut_as_the_tokenizer_cuts_them():
    from tokenizers import Tokenizer

    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, (codes, size) = Tokenizer.from_file(file), token_files._encoder(file, 2)
    rng = random.Random(12)
    pieces = ["<|endoftext|>", "<|", " ", " ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "a", "the", "don't", "'ll", "1", "é", "中", "😀", "\x1c", "."]
    made_up = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(20_000)]
    for text, data in zip(made_up, codes(made_up)):
        assert np.frombuffer(data, f"<u{size}").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_of_no_documents_and_of_null_and_repeated_ids(spark, scratch_dir):
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    token_files.write_token_files(documents(spark).limit(0), f"{scratch_dir}/none", file, 2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a")], "doc_id long, text string")
    token_files.write_token_files(rows, f"{scratch_dir}/odd", file, 2)
    found = token_files.read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in found] == [(None, 0), (3, 2), (3, 4)]


def test_pieces_equal_the_library(spark):
    import sentencepiece

    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = piece_codec.encode_pieces(documents(spark), file)
    decoded = piece_codec.decode_pieces(encoded, file)
    found = {r.doc_id: (r.ids, r.text) for r in decoded.collect()}
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_eos=True)
        assert found[i] == (ids, library.decode(ids)), text
    assert piece_codec.encode_pieces(documents(spark).limit(0), file).count() == 0


def test_decoding_of_bytes_that_are_not_text(spark):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = piece_codec.PieceModel(file)
    lone = model.bytes_at + 0xE2  # the first byte of a longer character, made up for the test
    rows = [(1, [lone, model.end_id]), (2, None), (3, [])]
    found = piece_codec.decode_pieces(spark.createDataFrame(rows, "doc_id long, ids array<int>"), file)
    assert {r.doc_id: r.text for r in found.collect()} == {1: "�", 2: "", 3: ""}
