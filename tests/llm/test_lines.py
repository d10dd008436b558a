from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pytest
import regex
import xxhash

from tests.llm.building import (
    WORDS,
    collect_multiset,
    documents,
    brute_force_components,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.measuring import measure_join_rows, measure_max_explode_rows
from toolcast.llm import edit_similarity, line_groups, lines
from toolcast.llm.edit_similarity import similar_pairs
from toolcast.llm.jobs import deduplicated_lines
from toolcast.llm.line_groups import (
    DEFAULT_MATCH_CONFIG,
    LineMatchConfig,
    build_block_masks,
)
from toolcast.llm.lines import dedup_lines, drop_repeated_lines, normalise_line
from toolcast.sources.scratch import release


def normalised(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


@cache
def fingerprint(line):
    words = line.encode().split()
    hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in words], np.uint64)
    weights = np.array([len(word) for word in words])
    bit_weights = weights @ (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1)
    return sum(1 << bit for bit in range(64) if 2 * bit_weights[bit] > weights.sum())


def edit_distance(a, b):
    row = positions = np.arange(len(b) + 1)
    items = np.array(list(b))
    for item in a:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (items != item)))
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


def is_similar(line_a, line_b, min_similarity):
    a, b = line_a.split(), line_b.split()
    return edit_distance(a, b) <= round((1 - min_similarity) * max(len(a), len(b)), 6)


def expected_texts(rows, config=DEFAULT_MATCH_CONFIG):
    """Compute the expected deduplicated texts by comparing all pairs of lines. `rows` must have distinct IDs."""
    count_words = cache(lambda line: Counter(line.split()))

    def is_near_duplicate(a, b):
        overlap = (count_words(a) & count_words(b)).total()
        max_length = max(count_words(a).total(), count_words(b).total())
        # Each unshared word costs an edit, so checking overlap first skips the slow edit distance for most pairs.
        return overlap >= round(config.min_similarity * max_length, 6) and is_similar(
            a, b, config.min_similarity
        )

    lines_by_id = {row[0]: row[1].split("\n") for row in sorted(rows)}
    distinct_lines = dict.fromkeys(
        normalised(line) for doc_lines in lines_by_id.values() for line in doc_lines
    )
    components = brute_force_components(
        [line for line in distinct_lines if line], is_near_duplicate
    )
    seen = Counter()

    def should_keep(line):
        component = components.get(normalised(line))
        seen[component] += 1
        return component is None or seen[component] == 1

    return Counter(
        (doc_id, "\n".join(filter(should_keep, doc_lines)))
        for doc_id, doc_lines in lines_by_id.items()
    )


def generate_line_variants(count, seed):
    """Generate near-duplicates of a base line, each with one or two words replaced."""
    rng, variants = random.Random(seed), []
    for _ in range(count):
        words = generate_text(seed, 90).split()
        for pos in rng.sample(range(len(words)), rng.randint(1, 2)):
            words[pos] = rng.choice(WORDS)
        variants.append(" ".join(words))
    return variants


def test_normalises_lines_across_unicode_scripts(spark):
    # Synthetic input: random mixes of letters, combining marks and symbols, plus long lines with no symbols.
    rng = random.Random(5)
    characters = "aZßÉÿžЖ漢𝐀7²\u0301    \t\r\xa0.-×÷😀"
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    texts += [f"a {chr(codepoint)} b" for codepoint in range(256)] + [
        "až " * 100_000,
        "漢 " * 100_000,
    ]
    docs_df = documents(spark, enumerate(texts))
    assert collect_multiset(
        docs_df, "doc_id", normalise_line(docs_df["text"])
    ) == Counter(enumerate(map(normalised, texts)))


def test_sample_matches_brute_force_deduplication(spark, small_dir):
    assert collect_multiset(
        deduplicated_lines(spark, small_dir), "doc_id", "text"
    ) == expected_texts(read_sample_rows(small_dir))


def test_removes_near_duplicates_regardless_of_fingerprint_distance(spark, monkeypatch):
    monkeypatch.setattr(line_groups, "TURN_FORMS", 100)
    rng, pairs = random.Random(6), []
    for seed, length in enumerate([4, 5, 8, 9, 10, 14, 20, 50, 120, 600] * 8):
        words = generate_text(seed, length).split()
        # Replace, insert or delete words up to roughly the edit limit; the new words are the rarest in the corpus.
        for pos in sorted(
            rng.sample(range(length), length // 5 + seed // 40), reverse=True
        ):
            edit_type = seed // 10 % 4
            new_word = f"new{seed}x{pos}"
            words[pos : pos + 1] = [[new_word], [new_word, words[pos]], []][
                edit_type if edit_type < 3 else rng.randrange(3)
            ]
        pairs.append((generate_text(seed, length), " ".join(words)))
    similar = [(a, b) for a, b in pairs if is_similar(a, b, 0.8)]
    assert (
        20
        < sum((fingerprint(a) ^ fingerprint(b)).bit_count() > 7 for a, b in similar)
        <= len(similar)
        < 60
    )
    rows = list(enumerate(line for pair in pairs for line in pair))
    assert collect_multiset(
        dedup_lines(documents(spark, rows)), "doc.doc_id", "text"
    ) == expected_texts(rows)


@pytest.mark.parametrize(
    "match", [LineMatchConfig(tile_rows=2), LineMatchConfig(5, 0.975, 4)]
)
def test_skewed_buckets_preserve_all_matches_without_python_udfs(
    spark, monkeypatch, match
):
    plans, original_stored = [], lines.stored
    monkeypatch.setattr(line_groups, "TILE_GROWTH", 16)
    monkeypatch.setattr(line_groups, "CROWDED_WORD_ROWS", 5)
    for module in (lines, line_groups, edit_similarity):
        monkeypatch.setattr(
            module,
            "stored",
            lambda df, label: plans.append(get_executed_plan(df))
            or original_stored(df, label),
        )
    variants = generate_line_variants(240, 1) + generate_line_variants(60, 2)
    # Lines with the same words shuffled share buckets with the variants but are not in their duplicate group.
    variants += [
        " ".join(random.Random(seed).sample(variants[0].split(), 90))
        for seed in range(5)
    ]
    random.Random(3).shuffle(variants)
    rows = [(doc_id, "\n".join(variants[doc_id::100])) for doc_id in range(100)]
    result_df = dedup_lines(documents(spark, rows), match)
    expected = expected_texts(rows, match)
    assert 2 < sum(len(text.splitlines()) for _, text in expected) < 250
    assert collect_multiset(result_df, "doc.doc_id", "text") == expected
    assert not regex.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(result_df)]),
    )


def test_fingerprint_collisions_avoid_all_pairs_comparison(spark, monkeypatch):
    def spy_similar_pairs(pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return similar_pairs(pairs_df, min_similarity)

    pair_counts = []
    monkeypatch.setattr(line_groups, "similar_pairs", spy_similar_pairs)
    # The long word dominates the SimHash, so all lines share a fingerprint even though few are one edit apart.
    rows = [
        (number, f"{'catalogue' * 3} page {number} of x{number}")
        for number in range(2000)
    ]
    rows += [
        (2000 + number, f"{'catalogue' * 3} leaf {number} of x{number}")
        for number in range(0, 2000, 100)
    ]
    assert collect_multiset(
        drop_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(rows[:2000])
    assert sum(pair_counts) < 40 * len(rows)


def test_fingerprint_keys_per_line_do_not_grow_with_corpus_size(spark):
    # With eight 8-bit blocks, a single block is too short to distinguish this many lines.
    originals = [(seed, generate_text(seed, 30)) for seed in range(600)]
    rows = originals + [(600 + seed, f"{line} more") for seed, line in originals]
    actual = Counter()

    def deduplicate():
        actual.update(
            collect_multiset(
                drop_repeated_lines(
                    documents(spark, rows), LineMatchConfig(max_distance=7)
                ),
                "doc_id",
                "text",
            )
        )

    assert measure_max_explode_rows(spark, "fingerprint", deduplicate) == 8 * len(rows)
    assert actual == Counter(originals)


def test_selects_rarest_words_per_line_without_shuffle(spark):
    lines_df = spark.range(200).selectExpr(
        "id AS node", "concat('the same four words w', id DIV 2) AS line"
    )
    rare_words_df = edit_similarity.rare_words(lines_df, 0.9)
    assert "Exchange" not in get_executed_plan(rare_words_df)
    assert (
        list(
            Counter(
                word for row in rare_words_df.collect() for word in row.words
            ).values()
        )
        == [2] * 100
    )


def test_word_counts_keep_checkpoints_and_query_plan_small(spark, monkeypatch):
    checkpoints = []
    original_stored = edit_similarity.stored
    monkeypatch.setattr(
        edit_similarity,
        "stored",
        lambda df, label: checkpoints.append(original_stored(df, label))
        or checkpoints[-1],
    )
    lines_df = spark.range(20_000).selectExpr(
        "id AS node", "concat('a', id, ' b', id) AS line"
    )
    assert len(get_executed_plan(edit_similarity.rare_words(lines_df, 0.8))) < 1_000_000
    assert 0 < sum(checkpoint_df.count() for checkpoint_df in checkpoints) < 128


def test_unrelated_lines_with_same_vocabulary_rarely_share_buckets(spark):
    lines_df = spark.createDataFrame(
        [(seed, generate_text(seed, 50)) for seed in range(2000)],
        "node long, line string",
    )
    buckets_df = edit_similarity.build_word_buckets(
        edit_similarity.rare_words(lines_df, 0.8), 0.8
    )
    assert (
        sum(
            count * (count - 1) // 2
            for count in collect_multiset(buckets_df, "bucket").values()
        )
        < 2000
    )


def test_small_vocabulary_needs_few_sketches_and_releases_large_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rng = random.Random(10)
    rows = [
        (doc_id, " ".join(rng.choices(WORDS[:400], k=30))) for doc_id in range(1500)
    ]
    existing_paths = set(checkpoint_dir.iterdir())
    deduplicated_df = drop_repeated_lines(
        documents(spark, [*rows, (1500, f"new {rows[0][1]}")])
    )
    checkpoints = {
        path.name.rpartition("-")[0]: path
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    }
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(rows)
    assert (
        2
        <= spark.read.parquet(
            str(checkpoints["toolcast-line-sketches"] / "rows")
        ).count()
        < len(rows) / 10
    )
    assert not checkpoints.keys() & {"toolcast-line-forms", "toolcast-rare-words"}


def test_shared_buckets_emit_few_rows_for_long_overlaps_and_prune_short_overlaps(spark):
    texts = [
        f"{generate_text(seed, 30)} {generate_text(1000 + seed // 4, 60)}"
        for seed in range(200)
    ]
    texts += [
        f"{generate_text(seed, 20)} {generate_text(2000 + seed // 2, 3)} {generate_text(3000 + seed, 20)}"
        for seed in range(200, 400)
    ]
    lines_df = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    rows_per_node = collect_multiset(
        line_groups.shared_buckets(lines_df, DEFAULT_MATCH_CONFIG), "node"
    )
    assert rows_per_node.keys() >= {(node,) for node in range(200)}
    assert len(rows_per_node) < 220
    assert rows_per_node.total() < 4 * 200


def test_lines_repeating_different_words_are_rarely_compared(spark, monkeypatch):
    def spy_similar_pairs(pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return similar_pairs(pairs_df, min_similarity)

    pair_counts = []
    rows = [
        (number, f"w{number} " * 100 + generate_text(11, 7)) for number in range(100)
    ]
    monkeypatch.setattr(line_groups, "similar_pairs", spy_similar_pairs)
    assert collect_multiset(
        drop_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(rows)
    assert sum(pair_counts) < len(rows)


def test_release_ignores_reloaded_and_derived_dataframes(spark):
    checkpoint_df = lines.stored(spark.range(3), "numbers")
    release(spark.read.parquet(*checkpoint_df.inputFiles()))
    release(checkpoint_df.where("id > 0"))
    assert checkpoint_df.count() == 3


def test_distinguishes_words_that_hash_to_same_character(spark, monkeypatch):
    monkeypatch.setattr(edit_similarity, "_LETTERS", edit_similarity._LETTERS[:1])
    pairs = [
        (1, 2, "a b c d e", "e d c b a"),
        (3, 4, "a b c d e f g h i j", "b c d e f g h i j a"),
    ]
    result_df = similar_pairs(
        spark.createDataFrame(pairs, "a int, b int, line_a string, line_b string"), 0.8
    )
    assert collect_multiset(result_df) == Counter([(3, 4)])


@pytest.mark.parametrize("least", [0.3, 0.5, 0.55, 0.68, 0.8])
def test_similar_lines_share_a_bucket_and_pass_position_filter(spark, least):
    rng, texts = random.Random(7), set()
    for length in [*range(1, 16)] * 2:
        words = rng.choices(WORDS[: rng.choice([2, 6, 3000])], k=length)
        for _ in range(6):
            texts.add(" ".join(words))
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                WORDS, k=rng.randint(len(words) == 1, 1)
            )
    texts = sorted(texts)
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(texts[a], texts[b], least)
    }
    # The rare words in these two lines occur beyond the largest position that can be encoded.
    expected_pairs.add((len(texts), len(texts) + 1))
    texts += [
        "the " * count + " ".join(f"w{number}" for number in range(5000))
        for count in (4000, 4500)
    ]
    lines_df = spark.createDataFrame(list(enumerate(texts)), "node long, line string")
    buckets_df = lines.stored(
        edit_similarity.build_word_buckets(
            edit_similarity.rare_words(lines_df, least), least
        ),
        "members",
    )
    candidates_df = (
        buckets_df.alias("a")
        .join(buckets_df.alias("b"), "bucket")
        .where(edit_similarity.passes_position_filter())
    )
    assert len(expected_pairs) > 50
    assert expected_pairs <= set(collect_multiset(candidates_df, "a.node", "b.node"))
    assert max(collect_multiset(buckets_df, "node", "bucket").values()) == 1


@pytest.mark.parametrize("least", [0.5, 0.6, 0.8])
def test_lines_at_max_edit_distance_share_enough_buckets_and_pass_sketch_filter(
    spark, least
):
    rng, texts = random.Random(12), []
    for length in [*range(1, 81)] * 12:
        words = rng.choices(WORDS[: rng.choice([1, 3, 8, 3000, 3000])], k=length)
        edited, edit_type = list(words), rng.randrange(4)
        # Evenly spaced edits are the worst case: they invalidate the most codes used for bucketing.
        spacing = round(1 / (1 - least), 6) - (edit_type == 1)
        for pos in (
            length - 1 - int(edit * spacing) for edit in range(int(length / spacing))
        ):
            new_word = f"new{len(texts)}x{pos}"
            edited[pos : pos + 1] = [[new_word], [new_word, words[pos]], []][
                edit_type if edit_type < 3 else rng.randrange(3)
            ]
        if edited and is_similar(" ".join(words), " ".join(edited), least):
            texts += [" ".join(words), " ".join(edited)]
    lines_df = spark.createDataFrame(list(enumerate(texts)), "node long, line string")

    def join_expected_pairs(df, condition):
        return df.alias("a").join(df.alias("b"), condition).where("a.node = b.node ^ 1")

    rare_words_df = lines.stored(edit_similarity.rare_words(lines_df, least), "picked")
    candidates_df = join_expected_pairs(
        edit_similarity.build_word_buckets(rare_words_df, least),
        edit_similarity.passes_position_filter(),
    )
    shared_counts = collect_multiset(
        candidates_df.where("a.bucket = b.bucket"), "a.node"
    )
    assert len(texts) > 400
    assert [
        node
        for node, min_shared in collect_multiset(rare_words_df, "node", "needed")
        if shared_counts[(node,)] < max(min_shared, 1)
    ] == []
    sketches_df = lines.stored(
        lines._build_sketches(lines_df, LineMatchConfig(min_similarity=least)),
        "sketches",
    )
    assert join_expected_pairs(
        sketches_df, edit_similarity.passes_sketch_filter()
    ).count() == len(texts)


def test_line_variants_avoid_all_pairs_comparison(spark, monkeypatch):
    def spy_similar_pairs(pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return similar_pairs(pairs_df, min_similarity)

    pair_counts = []
    rows = list(enumerate(generate_line_variants(250, 8)))
    monkeypatch.setattr(line_groups, "similar_pairs", spy_similar_pairs)
    assert collect_multiset(
        drop_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(rows[:1])
    assert sum(pair_counts) < 40 * len(rows)


def test_candidate_pairs_are_not_regenerated_for_every_shared_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(line_groups, "STRIP_ROWS", 50)
    variants = generate_line_variants(80, 9)
    # Swapping a line's halves preserves its sketch and nearly all its buckets, but it no longer matches any variant.
    swapped = [
        " ".join(line.split()[45:] + line.split()[:45]) for line in variants[:60]
    ]
    rows = list(enumerate(variants + swapped))
    actual = Counter()
    docs_df = documents(spark, rows)
    pair_count = measure_join_rows(
        spark,
        "order",
        lambda: actual.update(
            collect_multiset(drop_repeated_lines(docs_df), "doc_id", "text")
        ),
    )
    assert actual == Counter([rows[0], rows[80]])
    assert 80 * 60 <= pair_count < 8 * 80 * 60


def test_fast_paths_match_reference_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(edit_similarity, "_LONG_WORDS", 2)
    rng = random.Random(4)
    words = generate_text(4, 60).split()
    texts = list(
        {
            " ".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 9)))
            for _ in range(90)
        }
    )
    texts += [
        " ".join(words[offset:] + ["new"] * (offset % 3) + words[: offset // 2])
        for offset in range(30)
    ]
    pairs = [(a, b, texts[a], texts[b]) for a, b in combinations(range(len(texts)), 2)]
    result_df = similar_pairs(
        spark.createDataFrame(pairs, "a int, b int, line_a string, line_b string"), 0.7
    )
    assert collect_multiset(result_df) == Counter(
        (a, b) for a, b, *line_pair in pairs if is_similar(*line_pair, 0.7)
    )
    assert (
        edit_distance(*texts[:2])
        == duckdb.execute("SELECT levenshtein(?, ?)", texts[:2]).fetchone()[0]
    )


@pytest.mark.parametrize(("forms", "tables"), [(0, 4), (10**8, 10), (10**10, 20)])
def test_block_masks_guarantee_shared_key_at_hamming_distance_three(forms, tables):
    masks = build_block_masks(3, forms)
    assert len(masks) == tables
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    rows = [
        (2, "Share this page!\n\n---\nSecond text\nsecond  TEXT."),
        (1, "share, this page\n---"),
    ]
    deduplicated_df = drop_repeated_lines(
        documents(spark, [*rows, (3, "SECOND text\n")])
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "share, this page\n---"), (2, "\n---\nSecond text")]
    )


def test_very_long_lines_are_compared_without_truncation(spark):
    line = generate_text(1, 100_000)
    rows = [
        (1, f"a {line} b"),
        (2, f"c {line} d"),
        (3, f"{line[:300_000]} {generate_text(2, 50_000)}"),
    ]
    rows += [(4, f"e f g {line} h")]
    assert collect_multiset(
        drop_repeated_lines(documents(spark, rows)), "doc_id"
    ) == Counter([(1,), (3,)])


def test_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    results = dedup_lines(docs_df).collect()
    assert Counter(tuple(row.doc) for row in results) == collect_multiset(docs_df)
    changed = {
        (row.doc.doc_id, *row.removed_lines)
        for row in results
        if row.text != row.doc.text or row.removed_lines
    }
    assert changed == {(2, 0), (-6, 3)}
    assert {row.n_lines for row in results if row.text is None} == {0}


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
