from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.building import (
    WORDS,
    collect_multiset,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from toolcast.llm.jobs import PACKING_TOKENIZER, packed_pieces
from toolcast.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from toolcast.llm.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tuple(
        tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def validate_and_sort_pieces(pieces, sequence_tokens):
    """Check that the pieces fill the sequences without gaps or overlaps, and return them in sequence order."""
    rows = pieces.orderBy("sequence_id", "offset").collect()
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, sequence_tokens)
        assert 0 < row.length <= sequence_tokens - row.offset
        position += row.length
    assert all(
        (prev.copy, prev.curve_key) <= (curr.copy, curr.curve_key)
        for prev, curr in pairwise(rows)
    )
    return rows


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_sample_tokens_are_packed_exactly_once(spark, sample_dir, encode):
    ids_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4")
        for doc_id, text, _ in read_sample_rows(sample_dir)
    }
    packed_counts = Counter()
    for row in validate_and_sort_pieces(packed_pieces(spark, sample_dir), 1024):
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_packing_groups_by_topic_regardless_of_row_order_and_partitioning(
    spark, tokenizer_file
):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices(WORDS[doc_id % 10 : 400 : 10], k=150)))
        for doc_id in range(700)
    ]
    pieces = pack_documents(documents(spark, rows), tokenizer_file)
    topics = [
        row.doc_id % 10
        for row in validate_and_sort_pieces(pieces, 1024)
        if row.start == 0
    ]
    assert np.mean([prev == curr for prev, curr in pairwise(topics)]) > 0.8
    assert collect_multiset(
        pack_documents(documents(spark, rows[::-1]).repartition(7), tokenizer_file)
    ) == collect_multiset(pieces)


def test_document_copies_are_packed_in_separate_curve_passes(spark, tokenizer_file):
    rows = [(doc_id, word) for doc_id, word in enumerate(WORDS[:30])]
    pieces = pack_documents(documents(spark, rows * 2 + rows[:1] * 600), tokenizer_file)
    packed = [
        (row.copy, row.doc_id)
        for row in validate_and_sort_pieces(pieces, 1024)
        if row.start == 0
    ]
    assert [(1, doc_id) for _, doc_id in packed[:30]] == packed[30:60]
    assert packed[60:] == [(copy_index, 0) for copy_index in range(2, 602)]


@pytest.mark.parametrize("separator_id", [0, 70_000])
def test_edge_case_rows_round_trip_through_sequences(
    spark, tokenizer_file, encode, separator_id
):
    pieces = pack_documents(
        documents(spark, make_edge_case_rows(), clashing=True),
        tokenizer_file,
        100,
        separator_id,
    )
    sequences = (
        assemble_sequences(pieces, 100, padding_id=9).orderBy("sequence_id").collect()
    )
    unpacked = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == 100 and set(token_ids[sequence.n_tokens :]) <= {9}
        for piece in sequence.pieces:
            if piece.start == 0:
                unpacked.append([piece.doc_id])
            unpacked[-1] += token_ids[piece.offset : piece.offset + piece.length]
    assert Counter(map(tuple, unpacked)) == Counter(
        (row[0], *encode(row[1]), separator_id) for row in make_edge_case_rows()
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {100}


def test_empty_table(spark, tokenizer_file):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), tokenizer_file)
        ).collect()
        == []
    )
