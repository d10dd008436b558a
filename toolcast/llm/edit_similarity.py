"""Word-level edit similarity for lines of words separated by single spaces, using only Spark expressions.

Similarity is one minus the word-level Levenshtein distance divided by the word count of the longer line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcast.llm.corpus import select_if, stored

# Up to this many words, the exact edit distance is cheaper to compute than its bounds.
_LONG_WORDS = 400
# Code points used to encode words as characters; all have five hexadecimal digits.
_LETTERS = range(0x10000, 0x100000)
# Word frequencies are estimated from a sample of one in this many lines.
_SAMPLE_INTERVAL = 4
_COUNT_SLOTS = 2**18
# Bit layout of an n-gram code, from high to low: frequency level, hash, position in the line.
_LEVEL_SHIFT, _HASH_BITS, _PLACE_BITS = 55, 40, 12
# Maximum number of words per code. The sum of their frequency levels must fit in eight bits.
_MAX_NGRAM_WIDTH = 3
_MAX_LEVEL = 255 // _MAX_NGRAM_WIDTH
# A line with this many words gets one extra code, and a line n * n times as long gets n.
_EXTRA_CODES_DIVISOR = 8
_ANY_POSITION = 2**_PLACE_BITS - 1
_HASH_MASK = (2**_HASH_BITS - 1) << _PLACE_BITS
_BITMAP_COLUMNS = [f"marks_{i}" for i in range(8)]
_BIT_COUNT_COLUMNS = [f"tally_{bit}" for bit in range(6)]


def similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return (`a`, `b`) for rows whose `line_a` and `line_b`, which must differ, meet `min_similarity`.

    Edit distance takes quadratic time, so it is skipped when cheaper checks decide the result. A pair is accepted
    if its position-wise mismatches fit the edit budget. Otherwise the common prefix and suffix are stripped.
    A pair is rejected if one remainder has too many words missing from the other. For long remainders,
    shared n-grams give upper and lower bounds on the distance.
    """
    pairs = pairs.withColumns(
        {"left": F.split("line_a", " "), "right": F.split("line_b", " ")}
    )
    pairs = pairs.withColumn(
        "allowed",
        _allowed_edits(F.greatest(F.size("left"), F.size("right")), min_similarity),
    )
    word_matches = F.zip_with("left", "right", lambda x, y: x.eqNullSafe(y))
    passes_hamming = F.size(F.array_remove(word_matches, True)) <= F.col("allowed")
    # Null out the words of accepted pairs so that they skip the remaining computation.
    pairs = pairs.withColumn("settled", passes_hamming)
    pairs = pairs.withColumns(
        {side: F.when(~F.col("settled"), F.col(side)) for side in ("left", "right")}
    )
    for _ in ("start", "end"):
        trimmed = {
            side: F.reverse(F.slice(side, F.col("unequal"), F.size(side)))
            for side in ("left", "right")
        }
        pairs = pairs.withColumn(
            "unequal", F.array_position(word_matches, False).cast("int")
        ).withColumns(trimmed)
    max_edits = F.col("allowed")
    is_long = F.size("left") > _LONG_WORDS
    bounds_result = (
        F.when(F.col("settled") | passes_hamming, True)
        .when(F.size(F.array_except("left", "right")) > max_edits, False)
        .when(is_long & (_edit_distance_upper_bound(5) <= max_edits), True)
        .when(
            is_long
            & (
                (_edit_distance_lower_bound(2) > max_edits)
                | (_edit_distance_lower_bound(3) > max_edits)
            ),
            False,
        )
    )
    pairs = pairs.withColumn("verdict", bounds_result)
    pairs = pairs.withColumns(
        {
            side: F.when(F.col("verdict").isNull(), F.col(side))
            for side in ("left", "right")
        }
    )
    is_similar = F.coalesce(
        "verdict",
        F.call_function("levenshtein", F.col("left"), F.col("right"), max_edits) >= 0,
    )
    return select_if(_encode_words_as_chars(pairs), is_similar, F.struct("a", "b"))


def rare_words(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the `size` and rarest n-gram codes (`words`) of each `node`'s `line`, for prefix filtering.

    A code represents a word trigram, which unrelated lines rarely share. An edit changes at most three codes, so
    with k edits allowed, the rarest unchanged code is among the 3 * k + 1 rarest of each line, and similar lines
    always share a code. If a third or half of the words may be edited, no trigram or bigram is guaranteed to
    survive, so codes represent bigrams or single words respectively.

    As the corpus grows, more unrelated lines share a single code by chance. Each line therefore keeps a few extra
    codes, each raising the required overlap by one: it shares at least `needed` codes with any similar line.

    This holds for any global ordering of codes, so approximate word counts are sufficient. They fit in a
    fixed-size lookup table, which lets each line select its codes independently without shuffling all words.
    """
    levels = _compute_frequency_levels(lines)
    width = (
        _MAX_NGRAM_WIDTH if min_similarity > 0.67 else 2 if min_similarity > 0.5 else 1
    )
    padding_code = F.lit(max(levels) << _LEVEL_SHIFT).cast("long")

    def encode_word(word_hash: Column) -> Column:
        level = F.ascii(
            F.substring(F.lit(levels), _hash_slot(word_hash) + 1, 1).cast("string")
        )
        return F.shiftleft(level.cast("long"), _LEVEL_SHIFT).bitwiseOR(
            word_hash.bitwiseAND(_HASH_MASK)
        )

    def extend_ngram(ngram: Column, word: Column) -> Column:
        # Double the accumulated hash so that the code depends on word order.
        return (
            ngram
            + ngram.bitwiseAND(2**_LEVEL_SHIFT - 1)
            + F.coalesce(word, padding_code)
        )

    def add_position(code: Column, position: Column) -> Column:
        # Non-nullable codes are sorted as primitives, which is faster.
        return F.coalesce(
            code.bitwiseOR(F.least(position, F.lit(_ANY_POSITION))), F.lit(0)
        )

    codes = F.transform(
        F.transform(F.split("line", " "), lambda word: F.xxhash64(word)), encode_word
    )
    ngrams, size = F.col("codes"), F.col("size")
    for offset in range(1, width):
        ngrams = F.zip_with(ngrams, F.slice("codes", 1 + offset, size), extend_ngram)
    max_edits = _allowed_edits(size, min_similarity)
    # Matching a longer line allows more edits, but each of its extra words means one fewer changed code in this line.
    max_changed = F.greatest(
        max_edits * width, _allowed_edits((size + 1) * width, min_similarity) - 1
    )
    rarest = F.slice(
        F.sort_array(F.transform(ngrams, add_position)),
        1,
        max_changed + 1 + _extra_code_count(size),
    )
    prefixes = (
        lines.select("node", codes.alias("codes"))
        .withColumn("size", F.size("codes"))
        .withColumn("rarest", rarest)
    )
    # If a line has duplicate rare codes, drop their positions so that it appears in each bucket only once.
    distinct_codes = F.array_distinct(
        F.transform("rarest", lambda code: code.bitwiseOR(_ANY_POSITION))
    )
    words = F.when(F.size(distinct_codes) < F.size("rarest"), distinct_codes).otherwise(
        F.col("rarest")
    )
    # The shortest possible match has the fewest extra codes, and a duplicate code counts only once.
    num_duplicates = F.size("rarest") - F.size("words")
    min_overlap = (
        F.least(F.size("rarest") - max_changed, 1 + _extra_code_count(size - max_edits))
        - num_duplicates
    )
    return prefixes.withColumn("words", words).select(
        "node", "size", "words", min_overlap.alias("needed")
    )


def build_word_buckets(prefixes: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per `rare_words` code with its `bucket`, position (`place`), line `size` and allowed `edits`."""
    with_edits = prefixes.withColumn(
        "edits", _allowed_edits(F.col("size"), min_similarity)
    )
    # Every line has a code. A plain explode would add a non-empty check that recomputes all codes for each word.
    codes = with_edits.select(
        "node", "size", "edits", F.explode_outer("words").alias("code")
    )
    position = F.col("code").bitwiseAND(_ANY_POSITION).cast("int")
    return codes.withColumns(
        {"bucket": F.shiftright("code", _PLACE_BITS), "place": position}
    ).drop("code")


def passes_position_filter() -> Column:
    """Return false only if `build_word_buckets` rows `a` and `b` cannot be aligned within the allowed edits.

    Each word of length difference between the lines, before or after the matched position, costs one edit.
    """
    size_diff, position_diff = (
        F.col(f"a.{name}") - F.col(f"b.{name}") for name in ("size", "place")
    )
    shift = F.when(
        F.greatest("a.place", "b.place") < _ANY_POSITION, position_diff
    ).otherwise(0)
    return F.abs(shift) + F.abs(size_diff - shift) <= F.greatest("a.edits", "b.edits")


def word_sketch(word_hash: Column, min_similarity: float) -> list[Column]:
    """Return aggregates that sketch a line: word count, required overlap (`shares`), word bitmap and bit counts.

    Each bit count is the number of words with a given hash bit set. Unlike the bitmap, it reflects repeated words.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), word_hash.bitwiseAND(63).cast("int")
    )
    segment = F.shiftright(word_hash, 6).bitwiseAND(len(_BITMAP_COLUMNS) - 1)
    bitmaps = (
        F.bit_or(F.when(segment == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    bit_counts = (
        F.sum(F.getbit(word_hash, F.lit(i))).cast("int").alias(name)
        for i, name in enumerate(_BIT_COUNT_COLUMNS)
    )
    size = F.count("*").cast("int")
    return [
        size.alias("size"),
        (size - _allowed_edits(size, min_similarity)).alias("shares"),
        *bitmaps,
        *bit_counts,
    ]


def passes_sketch_filter() -> Column:
    """Return false only if sketches `a` and `b` prove that their lines have too few words in common.

    Each bit set in only one bitmap implies at least one word missing from the other line, and an edit
    changes each bit count by at most one.
    """

    def max_overlap(side: str, other: str) -> Column:
        return F.col(f"{side}.size") - F.expr(
            " + ".join(f"bit_count({side}.{x} & ~{other}.{x})" for x in _BITMAP_COLUMNS)
        )

    min_overlap = F.greatest("a.shares", "b.shares")
    sizes_ok = F.least("a.size", "b.size") >= min_overlap
    max_count_diff = F.greatest(
        *(F.abs(F.col(f"a.{name}") - F.col(f"b.{name}")) for name in _BIT_COUNT_COLUMNS)
    )
    bit_counts_ok = F.greatest("a.size", "b.size") - max_count_diff >= min_overlap
    return (
        sizes_ok
        & bit_counts_ok
        & (max_overlap("a", "b") >= min_overlap)
        & (max_overlap("b", "a") >= min_overlap)
    )


def _compute_frequency_levels(lines: DataFrame) -> bytes:
    """Return one frequency level per hash slot as an ASCII byte. Doubling the count raises the level by three."""
    sampled_lines = lines.filter(
        F.pmod(F.xxhash64("node"), F.lit(_SAMPLE_INTERVAL)) == 0
    )
    words = sampled_lines.select(F.explode(F.split("line", " ")).alias("word"))
    counts = words.groupBy(_hash_slot(F.xxhash64("word")).alias("slot")).count()
    level = (
        F.least(1 + F.round(3 * F.log2("count")), F.lit(_MAX_LEVEL))
        .cast("int")
        .alias("level")
    )
    slots_by_level = counts.groupBy(level).agg(F.collect_list("slot").alias("slots"))
    levels = bytearray(_COUNT_SLOTS)
    for level_value, slots in stored(slots_by_level, "word-levels").collect():
        for slot in slots:
            levels[slot] = level_value
    return bytes(levels)


def _hash_slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(_COUNT_SLOTS - 1).cast("int")


def _allowed_edits(num_words: Column, min_similarity: float) -> Column:
    return (num_words * (1 - F.lit(min_similarity).cast("decimal(10, 9)"))).cast("int")


def _extra_code_count(num_words: Column) -> Column:
    return F.sqrt(num_words / _EXTRA_CODES_DIVISOR).cast("int")


def _edit_distance_lower_bound(width: int) -> Column:
    """Return a lower bound on the edit distance: one edit changes at most `width` n-grams of that length."""
    return (
        F.size(
            F.array_except(_ngram_hashes("left", width), _ngram_hashes("right", width))
        )
        / width
    )


def _edit_distance_upper_bound(width: int) -> Column:
    """Return an upper bound: the first word of a shared n-gram with the same rank in both lines needs no edit."""
    left = _ngram_hashes("left", width)
    right = _ngram_hashes("right", width)
    is_aligned = F.zip_with(
        F.array_intersect(left, right),
        F.array_intersect(right, left),
        lambda x, y: x == y,
    )
    return (
        F.size("left") + F.size("right") - 2 * F.size(F.array_remove(is_aligned, False))
    )


def _ngram_hashes(words_col: str, width: int) -> Column:
    last_words = F.slice(words_col, width, F.size(words_col))
    return F.transform(
        last_words,
        lambda _, start: F.xxhash64(
            *(F.get(words_col, start + i) for i in range(width))
        ),
    )


def _encode_words_as_chars(pairs: DataFrame) -> DataFrame:
    """Encode `left` and `right` as one character per word, because `levenshtein` operates on strings.

    Words are mapped to characters by hash. On a collision within a pair, they are mapped by their index in the
    pair's vocabulary (`alphabet`) instead, which takes quadratic time.
    """

    def encode_by_hash(word: Column) -> Column:
        return F.hex(_LETTERS.start + F.pmod(F.xxhash64(word), F.lit(len(_LETTERS))))

    def encode_by_index(word: Column) -> Column:
        return F.lpad(
            F.hex(_LETTERS.start - 1 + F.array_position("alphabet", word)), 8, "0"
        )

    def encode(side: str) -> Column:
        hashed = F.concat_ws("000", F.lit(""), f"{side}_letters")
        digits = F.when(
            F.col("is_ambiguous"), F.array_join(F.transform(side, encode_by_index), "")
        ).otherwise(hashed)
        return F.decode(F.unhex(digits), "UTF-32")

    code_points = {
        f"{side}_letters": F.transform(side, encode_by_hash)
        for side in ("left", "right")
    }
    pairs = pairs.withColumns(
        {**code_points, "alphabet": F.array_union("left", "right")}
    )
    has_collision = F.size(F.array_union(*code_points)) < F.size("alphabet")
    return pairs.withColumn("is_ambiguous", has_collision).withColumns(
        {side: encode(side) for side in ("left", "right")}
    )
