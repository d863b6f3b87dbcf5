"""SentencePiece segmentation sampling for subword regularisation, with lossless decoding.

Encoding and decoding are column expressions and need no shuffle. A row's segmentation depends only on its text, its
key and the seed, so the ids are stable across task retries and repartitioning. Change the seed to resample each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.llm.arrays import byte_lengths, iter_chunk_slices
from candlemill.llm.columns import column, utf8_bytes
from candlemill.llm.piece_lattice import PieceVocabulary


@dataclass(frozen=True)
class PieceSampler:
    """Samples segmentations, weighted by their probability raised to the power ``alpha``.

    At 0 all segmentations are equally likely, while a large ``alpha`` almost always gives the most probable one.
    """

    vocabulary: PieceVocabulary
    alpha: float = 0.2
    seed: int = 0

    def encode(self, key: str = "doc_id", text: str = "text") -> Column:
        """Encode each text as piece ids, without truncation. A null or empty text gives an empty array.

        Duplicate texts are sampled independently unless they also share a key. Null is treated as a regular key
        value. Only the key and text columns are read.
        """
        return self._sample(key, text, decoded=False)["ids"]

    def round_trip(self, key: str = "doc_id", text: str = "text") -> Column:
        """Return a struct of ``ids`` and their ``decoded`` text, to encode and validate a corpus in one pass."""
        return self._sample(key, text, decoded=True).cast(
            "struct<ids: array<int>, decoded: string>"
        )

    def decode(self, ids: str = "ids") -> Column:
        """Decode each array of ids to text, skipping control, null and unknown ids. A null array gives empty text."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in iter_chunk_slices(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                ):
                    yield self.vocabulary.decode(id_lists[chunk])

        return F.arrow_udf(decode_batches, "binary")(
            column(ids).cast("array<long>")
        ).cast("string")

    def _sample(self, key: str, text: str, decoded: bool) -> Column:
        def sample_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, seeds in batches:
                for chunk in iter_chunk_slices(byte_lengths(texts)):
                    chunk_seeds = seeds[chunk].to_numpy().view(np.uint64)
                    ids = self.vocabulary.sample(
                        texts[chunk].to_pylist(), chunk_seeds, self.alpha
                    )
                    decoded_texts = (
                        self.vocabulary.decode(ids)
                        if decoded
                        else pa.nulls(len(ids), pa.binary())
                    )
                    yield pa.StructArray.from_arrays(
                        [ids, decoded_texts], ["ids", "decoded"]
                    )

        sample_udf = F.arrow_udf(sample_batches, "ids array<int>, decoded binary")
        return sample_udf(utf8_bytes(text), F.xxhash64(F.lit(self.seed), column(key)))
