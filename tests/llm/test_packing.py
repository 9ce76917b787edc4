"""Test that sequence packing preserves all tokens, leaves no gaps and groups similar documents."""

import itertools
import os
import random
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aquatally.llm import tokens
from aquatally.llm.packing import assemble_sequences, hilbert_keys, pack_along_curve
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 1_000)
    parts = [
        *"    \n\n\t\xa0 \u3000\x85\x1f",
        "a",
        "é",
        "'s",
        "'",
        "7",
        "!",
        "<|endoftext|>",
        "😀",
    ]
    parts += [".", ",", "...", "the", "Word", "\r\n"]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokens.TokenEncoder(Path(get_tokenizer_path(name)).read_text())
    for size in (0, 300, 300, 300, 300):
        texts = [
            None,
            *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(size)),
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("separate_repeats", [False, True])
def test_pieces_fill_sequences_and_reconstruct_edge_case_rows(spark, separate_repeats):
    pack = partial(
        pack_along_curve, sequence_tokens=100, separate_repeats=separate_repeats
    )
    packed = pack(documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(), 1)
    reconstructed, ids, position = Counter(), [], 0
    for piece in packed.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(position, 100),
            len(ids),
        )
        assert (
            0 < piece.length == len(unpack_token_ids(piece.ids)) <= 100 - piece.offset
        )
        ids = ids + unpack_token_ids(piece.ids)
        position = position + piece.length
        if len(ids) == piece.doc_tokens:
            reconstructed[piece.doc_id, *ids] += 1
            ids = []
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    assert reconstructed == Counter(
        (row[0], *encode(row[1] or "").ids, 1) for row in EDGE_CASE_ROWS
    )
    reordered = documents(spark, EDGE_CASE_ROWS[::-1]).coalesce(1)
    assert_same_rows(packed, pack(reordered, get_tokenizer_path(), 1))


def test_separate_repeats_packs_duplicates_in_successive_curve_passes(spark):
    rows = [(n, generate_text(n, 30)) for n in range(40)]
    docs = documents(spark, rows + rows[:20] + rows[:10])
    pieces = pack_along_curve(
        docs, get_tokenizer_path(), 1, separate_repeats=True
    ).filter("start = 0")
    ordered_pieces = pieces.orderBy("sequence_id", "offset").collect()
    assert len(ordered_pieces) == 70
    for curve_pass in (ordered_pieces[:40], ordered_pieces[40:60], ordered_pieces[60:]):
        assert sorted(piece.doc_id for piece in curve_pass) == list(
            range(len(curve_pass))
        )
        assert curve_pass == sorted(curve_pass, key=lambda piece: piece.curve_key)


def test_curve_order_clusters_documents_by_language(spark):
    rows = [(n, generate_text(n, 200, ("en", "fr", "el")[n % 3])) for n in range(90)]
    pieces = pack_along_curve(documents(spark, rows), get_tokenizer_path(), 1).filter(
        "start = 0"
    )
    languages = [
        piece.doc_id % 3 for piece in pieces.orderBy("sequence_id", "offset").collect()
    ]
    assert len(list(itertools.groupby(languages))) <= 15


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def make_piece(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    rows = [make_piece(0, 2, 7), make_piece(0, 0, 5, 6), make_piece(1, 0, 8, 9)]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = assemble_sequences(pieces, pad_id=300, sequence_tokens=5).orderBy(
        "sequence_id"
    )
    assert [unpack_token_ids(row.ids) for row in sequences.collect()] == [
        [5, 6, 7, 300, 300],
        [8, 9],
    ]


def test_empty_table_produces_no_pieces(spark):
    assert pack_along_curve(documents(spark, []), get_tokenizer_path(), 1).count() == 0
