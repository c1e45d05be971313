"""Packing, token files and token counts against the tokenizer libraries run on whole texts."""

import os
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shotlake.llm.packing import best_two_fit, pack_documents
from shotlake.llm.token_counts import count_tokens
from shotlake.llm.token_files import read_token_files, write_token_files
from shotlake.session import run_folder
from tests.llm.brute import SCHEMA, corpus

FOLDER = os.environ["TOKENIZER_DIR"]


def whole(rows, name, end):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{name}")
    return {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4") for i, text, *_ in rows}


def test_packed_pieces_hold_every_token_once(spark):
    rows = corpus()
    ids = whole(rows, "byte_bpe_50k.json", 2)
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), f"{FOLDER}/byte_bpe_50k.json").collect()
    at = {}
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["start"] == at.get(r["doc_id"], 0) and zlib.crc32(piece.tobytes()) == r["ids_crc32"]
        at[r["doc_id"]] = r["start"] + r["length"]
    assert at == {i: len(x) for i, x in ids.items()}
    full = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == full.get(r["sequence_id"], 0)
        full[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(full.values()) <= 1024 and len(full) <= sum(map(len, ids.values())) / 1024 + 2


def test_two_items_take_the_place_of_the_smallest():
    bins, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    # 6 and 3 leave a gap of 1; 2 and 2 fill it once 3 gives way.
    assert bins.tolist() == [0, 1, 0, 0]


def test_token_files_give_back_what_was_written(spark):
    rows = corpus()
    ids = whole(rows, "word_bpe_49k.json", 1)
    folder = run_folder(spark, "token-files")
    write_token_files(spark.createDataFrame(rows[::-1], SCHEMA), folder, f"{FOLDER}/word_bpe_49k.json")
    want, at = set(), 0
    for i in sorted(ids):
        want.add((i, at, len(ids[i]), zlib.crc32(ids[i].tobytes())))
        at += len(ids[i])
    assert {tuple(r) for r in read_token_files(spark, folder).collect()} == want


def test_counts_equal_those_of_whole_texts(spark):
    rows = corpus()
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    got = count_tokens(spark.createDataFrame(rows, SCHEMA), f"{FOLDER}/piece_bpe_32k.model", limit=50).collect()
    counts = {i: len(model.encode(text or "")) for i, text, *_ in rows}
    assert {tuple(r) for r in got} == {(i, len((text or "").encode()), counts[i], counts[i] > 50) for i, text, *_ in rows}
