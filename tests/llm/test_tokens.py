from __future__ import annotations

import json
import random
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.building import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from toolcast.llm import tokenization
from toolcast.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from toolcast.llm.token_counts import count_tokens
from toolcast.llm.tokenization import Encoder, resolve_tokenizer_path

TOKENIZERS = [PACKING_TOKENIZER, COUNTING_TOKENIZER, "piece_bpe_32k.model"]
# Text fragments that produce word-boundary edge cases when concatenated.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85  .,!?;:'aZ09<|>éÀàíß×÷Σİ漢😀̸́\x00",
    " ",
    "  ",
    "'s",
    "'ll",
    "word",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<s>"]


@cache
def library(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ]


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


def expected_counts(rows, name=COUNTING_TOKENIZER):
    encode = library(resolve_tokenizer_path(name))
    return Counter(
        (row[0], len((row[1] or "").encode()), len(encode(row[1] or "")))
        for row in rows
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 500_000)
    encoder = Encoder(resolve_tokenizer_path(name))
    texts = generate_edge_case_texts(20_000)
    for batch in (texts[:100], texts, [""], texts[50:150]):
        assert encode_to_lists(encoder, batch) == list(
            map(library(resolve_tokenizer_path(name)), batch)
        )


def test_encodes_whole_texts_when_tokenizer_needs_cross_word_context(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    assert encode_to_lists(Encoder(str(path)), generate_edge_case_texts(500)) == list(
        map(library(str(path)), generate_edge_case_texts(500))
    )


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    counts = document_token_counts(spark, sample_dir)
    assert collect_multiset(counts, "doc_id", "n_bytes", "n_tokens") == expected_counts(
        read_sample_rows(sample_dir)
    )
    assert {(row.n_tokens > 2048, row.over_limit) for row in counts.collect()} == {
        (True, True),
        (False, False),
    }


@pytest.mark.parametrize("name", TOKENIZERS)
def test_normalisation_preserves_counts_for_edge_case_rows(spark, tmp_path, name):
    rows = [*make_edge_case_rows(), *enumerate(generate_edge_case_texts(3000), 100)]
    counts = count_tokens(
        documents(spark, rows, clashing=True),
        resolve_tokenizer_path(name),
        str(tmp_path),
    )
    assert collect_multiset(counts, "doc_id", "n_bytes", "n_tokens") == expected_counts(
        rows, name
    )


def test_only_distinct_cache_misses_are_appended(spark, tmp_path):
    def get_hits_and_cache_size(texts, name=COUNTING_TOKENIZER):
        counts = count_tokens(
            documents(spark, enumerate(texts)),
            resolve_tokenizer_path(name),
            str(tmp_path),
        )
        assert collect_multiset(
            counts, "doc_id", "n_bytes", "n_tokens"
        ) == expected_counts(enumerate(texts), name)
        return [
            row.cache_hit for row in counts.orderBy("doc_id").collect()
        ], spark.read.parquet(str(tmp_path)).count()

    assert get_hits_and_cache_size(["a b", "a b", "a \n b", "a\tb", "c"]) == (
        [False] * 5,
        2,
    )
    assert get_hits_and_cache_size(["a  b", "d", "c"]) == ([True, False, True], 3)
    cache_files = set(tmp_path.rglob("*"))
    assert get_hits_and_cache_size(["d"]) == ([True], 3)
    assert set(tmp_path.rglob("*")) == cache_files
    assert get_hits_and_cache_size(["a b", "a  b"], PACKING_TOKENIZER) == (
        [False, False],
        5,
    )


def test_duplicate_cache_entries_do_not_duplicate_output_rows(spark, tmp_path):
    docs = documents(spark, [(1, "a b")])
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    count_tokens(docs, path, str(tmp_path))
    for part_file in list(tmp_path.rglob("*.parquet")):
        part_file.with_name(f"again-{part_file.name}").write_bytes(
            part_file.read_bytes()
        )
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert collect_multiset(count_tokens(docs, path, str(tmp_path))) == Counter(
        [(1, 3, 2, True)]
    )


def test_empty_table(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []),
            resolve_tokenizer_path(COUNTING_TOKENIZER),
            str(tmp_path),
        ).collect()
        == []
    )
