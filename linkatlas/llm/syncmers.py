"""Document fingerprinting with closed syncmers, using column expressions that run entirely in the JVM.

A k-mer is a sequence of k tokens. It is a *closed syncmer* if its s-mer with the smallest hash is its first or its
last (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the k-mer itself, so a
passage has the same anchors in any context. About 2 / (k - s + 1) of all k-mers are selected, including at least one
of any k - s consecutive k-mers.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.functions.once import evaluate_once
from linkatlas.llm.documents import to_documents, collapse_whitespace

K, S = 8, 2
FINE_K, FINE_S = 12, 4
# A text is *sparse* if it has fewer anchors, or more bytes per anchor, than this. Prose has about 20 bytes per anchor.
_FEW_ANCHORS, _BYTES_PER_ANCHOR = 16, 128
# Thai, Lao, kana and Han ranges. These scripts have no spaces between words, so each character is a token.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
# Visible ASCII is tried first, because Java tests one range much faster than a union of several.
WORD_PATTERN = rf"(?:[!-~]++|[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}])++|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = "(?s)."


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often nested lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def _consecutive_elements(values: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` consecutive elements as separate columns. This is much cheaper than a slice per position."""
    return [
        F.get(values, start + offset if offset else start) for offset in range(length)
    ]


def anchors(
    text: Column | str, k: int = K, s: int = S, unit: str = WORD_PATTERN
) -> Column:
    """Return the text's closed syncmers in order, each as a 32-bit ``hash`` and the ``position`` of its first token.

    ``unit`` is a regex that matches one token. A text too short to have a syncmer, including a null or empty one, gets
    a single anchor covering all its tokens.
    """
    if not 0 < s < k:
        raise ValueError("Syncmers need 0 < s < k")
    last_offset = k - s

    def build_anchor(hash_value: Column, position: Column) -> Column:
        return F.struct(
            F.shiftrightunsigned(hash_value, 32).alias("hash"),
            position.alias("position"),
        )

    def select_closed_syncmers(smer_hashes: Column) -> Column:
        def get_smers(start: Column) -> list[Column]:
            return _consecutive_elements(smer_hashes, start, last_offset + 1)

        def is_closed(start: Column) -> Column:
            first, *middle, last = get_smers(start)
            return (
                F.least(first, last) <= reduce(F.least, middle)
                if middle
                else F.lit(True)
            )

        syncmer_starts = F.filter(
            F.sequence(F.lit(0), F.size(smer_hashes) - last_offset - 1), is_closed
        )
        return F.transform(
            syncmer_starts,
            lambda i: build_anchor(
                F.xxhash64(*get_smers(i)[:-1:s], get_smers(i)[-1]), i
            ),
        )

    def extract_anchors(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(tokens) - s)
        smer_hashes = F.transform(
            starts, lambda i: F.xxhash64(*_consecutive_elements(tokens, i, s))
        )
        syncmers = _bind_once(
            _bind_once(smer_hashes, select_closed_syncmers),
            lambda arr: F.when(F.size(arr) > 0, arr),
        )
        return F.coalesce(
            F.when(F.size(tokens) >= k, syncmers),
            F.array(build_anchor(F.xxhash64(tokens), F.lit(0))),
        )

    return _bind_once(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(unit), 0),
        extract_anchors,
    )


def format_fingerprint(text_anchors: Column | str) -> Column:
    """Serialize anchors as space-separated ``position:hash`` pairs for storage or comparison."""
    formatted = F.transform(
        text_anchors,
        lambda x: F.concat(x.position.cast("string"), F.lit(":"), F.hex(x.hash)),
    )
    return F.array_join(formatted, " ")


def match(left: Column, right: Column) -> Column:
    """Compare two texts' anchors and return a struct of ``shared`` and ``likeness``.

    ``shared`` lists the first ``left`` and ``right`` position of each common hash, sorted by left position. Anchors
    from the same passage have a constant offset. ``likeness`` is the Jaccard similarity of the two sets of hashes.
    """
    # Pack each anchor into one integer that sorts by hash, then side, so that the two first positions are adjacent.
    midpoint, low_mask = 1 << 31, (1 << 32) - 1
    left_packed = F.transform(
        left, lambda x: F.shiftleft(x.hash, 32) + (midpoint - 1) - x.position
    )
    right_packed = F.transform(
        right, lambda x: F.shiftleft(x.hash, 32) + midpoint + x.position
    )

    def match_sorted(packed: Column) -> Column:
        def is_duplicate_hash(index: Column) -> Column:
            return F.shiftright(packed[index], 32) == F.shiftright(
                packed[index - 1], 32
            )

        def unpack_positions(index: Column) -> Column:
            previous, current = (
                packed[i].bitwiseAND(low_mask) - midpoint for i in (index - 1, index)
            )
            return F.struct((-1 - previous).alias("left"), current.alias("right"))

        def summarize_matches(duplicates: Column) -> Column:
            shared = F.filter(
                duplicates, lambda pair: (pair["left"] >= 0) & (pair["right"] >= 0)
            )
            similarity = F.size(shared) / (F.size(packed) - F.size(duplicates))
            return F.struct(
                F.sort_array(shared).alias("shared"), similarity.alias("likeness")
            )

        indices = F.sequence(F.lit(1), F.size(packed) - 1)
        return _bind_once(
            F.transform(F.filter(indices, is_duplicate_hash), unpack_positions),
            summarize_matches,
        )

    return _bind_once(F.sort_array(F.concat(left_packed, right_packed)), match_sorted)


def _is_sparse(text: Column, text_anchors: Column) -> Column:
    return F.size(text_anchors) < F.greatest(
        F.lit(_FEW_ANCHORS), F.octet_length(text) / _BYTES_PER_ANCHOR
    )


def compute_fingerprints(
    docs: DataFrame,
    other_columns: Sequence[str] = (),
    k: int = K,
    s: int = S,
    unit: str = WORD_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, ``anchors``, ``fingerprint`` and ``document`` per row. Equal texts have equal fingerprints.

    A shared sequence needs at least 2k - s - 1 tokens to guarantee an anchor, which is too coarse for short or unspaced
    texts. Their fingerprints therefore append '/' and *fine* anchors: character-level syncmers computed after
    collapsing whitespace.

    ``other_columns`` lists additional text columns to compare each row's text with, such as other versions. The
    ``versus`` struct has a field for each, with that text's ``fingerprint``, plus ``shared`` and ``likeness`` as in
    ``match``. If either text has fine anchors, those of both count towards ``likeness``, and ``shared_fine`` has their
    positions. Null is treated as empty, and two empty texts have a similarity of 1. Rows are processed independently,
    regardless of their ids.
    """

    def compute_coarse_anchors(text: Column) -> Column:
        def add_sparse_flag(text_anchors: Column) -> Column:
            is_sparse = _is_sparse(text, text_anchors) & F.lit(
                unit != CHARACTER_PATTERN
            )
            return F.struct(text_anchors.alias("anchors"), is_sparse.alias("sparse"))

        return _bind_once(anchors(text, k, s, unit), add_sparse_flag)

    def add_fine_anchors(sketches: Column) -> Column:
        def refine_sketch(sketch: Column, index: Column) -> Column:
            other_is_sparse = F.when(
                index == 0, F.array_contains(sketches.sparse, True)
            ).otherwise(sketches[0].sparse)
            fine_anchors = anchors(
                F.trim(collapse_whitespace(texts[index])),
                FINE_K,
                FINE_S,
                CHARACTER_PATTERN,
            )
            return sketch.withField(
                "fine", F.when(sketch.sparse | other_is_sparse, fine_anchors)
            )

        return F.transform(sketches, refine_sketch)

    def format_sketch(sketch: Column) -> Column:
        return F.concat_ws(
            " / ",
            format_fingerprint(sketch.anchors),
            F.when(sketch.sparse, format_fingerprint(sketch.fine)),
        )

    def compare_sketches(base: Column, other: Column) -> Column:
        def build_comparison(coarse_match: Column) -> Column:
            use_fine = base.sparse | other.sparse
            combined_match = match(
                F.concat(base.anchors, base.fine), F.concat(other.anchors, other.fine)
            )
            return F.struct(
                coarse_match.shared.alias("shared"),
                F.when(use_fine, combined_match.likeness)
                .otherwise(coarse_match.likeness)
                .alias("likeness"),
                format_sketch(other).alias("fingerprint"),
                F.when(use_fine, match(base.fine, other.fine).shared).alias(
                    "shared_fine"
                ),
            )

        return _bind_once(match(base.anchors, other.anchors), build_comparison)

    def build_report(sketches: Column) -> Column:
        base = sketches[0]
        result = F.struct(
            base.anchors.alias("anchors"), format_sketch(base).alias("fingerprint")
        )
        comparisons = [
            compare_sketches(base, sketches[index]).alias(name)
            for index, name in enumerate(other_columns, 1)
        ]
        return (
            result.withField("versus", F.struct(*comparisons))
            if other_columns
            else result
        )

    texts = F.array("text", *(F.col("document")[name] for name in other_columns))
    report = _bind_once(
        _bind_once(F.transform(texts, compute_coarse_anchors), add_fine_anchors),
        build_report,
    )
    rows = to_documents(docs).select(
        "doc_id", "document", evaluate_once(report).alias("report")
    )
    columns = ["doc_id", "report.anchors", "report.fingerprint", "document"]
    return (
        rows.select(*columns, "report.versus")
        if other_columns
        else rows.select(*columns)
    )
