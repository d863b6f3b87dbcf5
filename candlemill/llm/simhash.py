"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are lowercased (A to Z only) and split into words on ASCII whitespace. A fingerprint bit is set if it is set in
the XXH64 of more than half of the text's shingles, including duplicates. A text shorter than the shingle size forms a
single shingle. A text that is null or has no words gets fingerprint zero, which is matched like any other.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate, top_n_per_group
from candlemill.llm.columns import column, map_texts, pack_columns, utf8_bytes
from candlemill.llm.popcount_grid import PopcountGrid, link_fingerprints
from candlemill.operators.components import connected_components
from candlemill.operators.lookup import salted_join
from candlemill.sources.scratch import staged

HASH_SEED = 42
# Number of shingles processed at a time, small enough that the per-bit counts fit in 16 bits.
_SHINGLES_PER_CHUNK = 1 << 15


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text, as a long."""
    return map_texts(partial(_compute_fingerprints, shingle_words), "long", text)


def find_near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    grid: PopcountGrid = PopcountGrid(),
) -> DataFrame:
    """Return one row per document, with its ``key``, ``fingerprint`` and ``component_id``.

    Fingerprints within ``grid.distance`` bits are linked, and each connected component's id is its smallest key.
    Duplicate rows are preserved. Rows with null keys are linked normally, and a component's id is null only if all its
    keys are. Other columns are ignored, and an empty input gives no rows. Only fingerprints are shuffled, never texts.
    """
    fingerprints = staged(
        documents.select(column(key), fingerprint(text, shingle_words)).toDF(
            "key", "fingerprint"
        )
    )
    components = _find_fingerprint_components(fingerprints, grid)
    component_ids = salted_join(
        components,
        aggregate(components, ["component"], "min(first) AS id"),
        "component",
        "fingerprint",
    )
    members = salted_join(
        fingerprints, component_ids.select("fingerprint", "id"), "fingerprint", "key"
    )
    return members.select("key", "fingerprint", "id").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    grid: PopcountGrid = PopcountGrid(),
) -> DataFrame:
    """Deduplicate documents, keeping only the row with the smallest key in each connected component.

    Null keys sort last. Ties are broken by a content hash, and only one copy of an exact duplicate is kept. All
    columns are preserved and may have any names. An empty input gives no rows.
    """
    dedup_key = F.concat_ws(":", F.md5(utf8_bytes(text)), column(key).cast("string"))
    sort_key = F.struct(
        column(key).isNull().alias("unnamed"),
        column(key).alias("key"),
        dedup_key.alias("identity"),
    )
    fingerprints = documents.select(sort_key, fingerprint(text, shingle_words)).toDF(
        "key", "fingerprint"
    )
    retained_keys = aggregate(
        _find_fingerprint_components(fingerprints, grid),
        ["component"],
        "min(first).identity AS identity",
    )
    rows = documents.select(dedup_key, pack_columns(documents.columns)).toDF(
        "identity", "row"
    )
    # Deduplicate the retained rows on the join key so that the texts are shuffled only once.
    deduplicated = top_n_per_group(
        rows.join(retained_keys, "identity", "left_semi"),
        ["identity"],
        "xxhash64(to_json(row))",
        1,
    )
    return deduplicated.select("row.*").toDF(*documents.columns)


def _find_fingerprint_components(
    fingerprints: DataFrame, grid: PopcountGrid
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum key (``first``) and its ``component``'s representative."""
    distinct_fingerprints = staged(
        aggregate(fingerprints, ["fingerprint"], "min(key) AS first")
    )
    labels = connected_components(
        link_fingerprints(distinct_fingerprints, grid).distinct()
    )
    joined = distinct_fingerprints.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return staged(
        joined.selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(fingerprint_bits, texts):
        if words := text.lower().split():
            width = min(shingle_words, len(words))
            shingles = map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(width))),
            )
            hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
            num_shingles = len(words) - width + 1
            bit_counts = np.zeros(64, np.int64)
            for start in range(0, num_shingles, _SHINGLES_PER_CHUNK):
                hash_bytes = np.fromiter(
                    hashes, "<u8", min(_SHINGLES_PER_CHUNK, num_shingles - start)
                ).view(np.uint8)
                bit_counts += (
                    np.unpackbits(hash_bytes)
                    .reshape(-1, 64)
                    .sum(axis=0, dtype=np.uint16)
                )
            bits[:] = 2 * bit_counts > num_shingles
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
