"""I-Match document fingerprints with randomized lexicons, implemented with Spark SQL functions only.

Very common terms do not distinguish documents, and very rare terms are often noise. I-Match (Chowdhury et al., 2002)
keeps the mid-frequency terms, sorts them and hashes the list. Changing one term changes that hash, so Kolcz et al.
(2004) also hash random subsets of the lexicon, some of which exclude the changed term. Here the subset sizes decay
geometrically: large subsets match only near-duplicates, while small ones tolerate heavy edits, at any document length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    ln,
    lower,
    nvl,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from voltmart.functions.names import quote
from voltmart.llm.rows import with_column_computed_once
from voltmart.operators.joins import broadcast_if_small, lookup_join


def build_idf_lexicon(
    documents: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0
) -> DataFrame:
    """Return each ``term`` whose ``idf``, ``ln(total rows / rows containing the term)``, is in ``[min_idf, max_idf]``.

    Terms are lowercased alphanumeric tokens. All rows count, including duplicates and rows with null text. The
    lexicon is computed eagerly and gets a broadcast hint if its measured size is small.
    """
    terms = documents.select(explode(_distinct_terms(col("text"))).alias("term"))
    term_idfs = terms.groupBy("term").agg(
        ln(lit(documents.count()) / count("*")).alias("idf")
    )
    return broadcast_if_small(term_idfs.filter(col("idf").between(min_idf, max_idf)))


def imatch_fingerprints(
    documents: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_subsets: int = 40,
    decay: float = 0.85,
    min_terms: int = 5,
) -> DataFrame:
    """Return each document's ``keys`` and ``signatures``, an array of ``num_subsets`` 64-bit hashes.

    Signature ``i`` hashes the text's sorted terms that fall in a random fraction ``decay ** i`` of the lexicon, or is
    null if there are none. The first signature is the classic I-Match hash. If a text has fewer than ``min_terms``
    lexicon terms, that signature hashes all its terms instead, so unrelated short texts are not treated as duplicates.

    Identical texts have identical signatures, null text is treated as empty, and texts are never truncated. Rows with
    the same keys (including null keys) and the same terms are deduplicated. Other columns are ignored.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    tokenized = documents.select(*map(quote, keys), _distinct_terms(col("text"))).toDF(
        *key_aliases, "terms"
    )
    tokenized = with_column_computed_once(
        tokenized, "all_terms", xxhash64(sort_array("terms"))
    )
    terms = tokenized.select(
        *key_aliases, "all_terms", posexplode_outer("terms").alias("position", "term")
    )
    term_codes = lookup_join(
        terms, lexicon.select("term", F.hash("term").alias("code")), "term"
    )
    # Always keep each text's first row so that documents with no lexicon terms are not dropped.
    term_codes = term_codes.filter("code is not null or coalesce(position, 0) = 0")
    doc_codes = term_codes.groupBy(*key_aliases, "all_terms").agg(
        sort_array(collect_set("code")).alias("codes")
    )

    def sample_codes(subset_index: int) -> Column:
        max_hash = min(round(decay**subset_index * 2**32), 2**32 - 1) - 2**31
        return F.filter(
            "codes", lambda code: F.hash(code, lit(subset_index)) <= max_hash
        )

    classic_hash = when(size("codes") >= min_terms, xxhash64("codes")).otherwise(
        col("all_terms")
    )
    subsets = array(*map(sample_codes, range(1, num_subsets))).cast("array<array<int>>")
    subset_hashes = transform(
        subsets, lambda codes: when(size(codes) > 0, xxhash64(codes))
    )
    return doc_codes.select(
        *key_aliases, concat(array(classic_hash), subset_hashes)
    ).toDF(*keys, "signatures")


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets where both signatures are null."""
    comparisons = array_compact(
        zip_with(left, right, lambda a, b: when(nvl(a, b).isNotNull(), a.eqNullSafe(b)))
    )
    return array_size(F.filter(comparisons, lambda is_equal: is_equal)) / array_size(
        comparisons
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as colon-separated hex, with an empty string for each null signature."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ":", "")
    )


def _distinct_terms(text: Column) -> Column:
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
