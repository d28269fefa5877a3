"""Interpolated modified Kneser-Ney word n-gram language model (Chen and Goodman, 1998).

Every n-gram of every document is counted. Counts are pre-aggregated map-side, so a frequent n-gram contributes one
entry per task to the shuffle. Shards form a grid over an n-gram's first and last word, which reduces skew from
frequent words. One additional shuffle per order computes the continuation counts for the next lower order.

The model is stored in the shared directory as sorted hash arrays, and is broadcast if its measured size is small
enough. Otherwise, each block of documents requests the entries it needs from the shards (Brants et al., EMNLP 2007)
and is scored against that subset using the same code.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.llm.arrays import concat_ranges
from searoom.llm.hash_arrays import (
    PACKED_SCHEMA,
    SHARD_KEY,
    HashArray,
    TableKey,
    unpack_keys,
    to_packed_table,
    unpack_tables,
)
from searoom.llm.rows import ChunkAnnotator, iter_chunks, build_output_batch
from searoom.llm.texts import TextBatch, WordSlices
from searoom.operators.joins import spread_out
from searoom.workspace import materialize, get_metric

# Maximum packed model size to broadcast. The unpacked model is about four times as large.
BROADCAST_BYTES = 32 << 20
# Target bytes of input text per table shard, and per document block in a shuffle-based lookup.
SHARD_TEXT_BYTES = 8 << 20
BLOCK_TEXT_BYTES = 8 << 20
# A task flushes its partial counts after this many words.
TALLY_WORDS = 1_500_000

# Tables stored per order. GRAMS: each n-gram's count, or below the highest order its continuation count (distinct
# preceding words). CONTEXTS: each context's total count, pruned count, and number of retained n-grams with a count of
# 1, 2 and 3+. SPECTRUM: counts of counts, i.e. the number of n-grams with a count of 1, 2, 3, 4 and 5+, under key 0.
GRAMS = "grams"
CONTEXTS = "contexts"
SPECTRUM = "spectrum"
_SINGLETON_KEY = np.zeros(1, np.uint64)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+. Fall back to 0, 0.5, 1 and 1.5 if the estimate is invalid."""
    counts = np.arange(1, 4)
    freqs = counts_of_counts[:4].astype(float)
    if freqs.all():
        estimate = (
            counts
            - (counts + 1)
            * freqs[0]
            / (freqs[0] + 2 * freqs[1])
            * freqs[1:]
            / freqs[:3]
        )
        if (estimate > 0).all():
            return np.concatenate([[0], estimate])
    return np.arange(4) / 2


@dataclass(frozen=True)
class _NgramKeyLayout:
    """N-gram key encoding and sharding scheme. A key concatenates word hashes, with 0 marking the start of the text."""

    min_counts: tuple[int, ...]
    side: int

    @property
    def order(self) -> int:
        return len(self.min_counts)

    @property
    def bits(self) -> int:
        return min(26, 63 // self.order)

    def last(self, keys: np.ndarray, n: int) -> np.ndarray:
        return keys & np.uint64((1 << n * self.bits) - 1)

    def context(self, keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(self.bits)

    def grams(self, words: WordSlices) -> np.ndarray:
        """Return the key of the highest-order n-gram ending at each word."""
        word_ids = np.maximum(words.hashes() >> np.uint64(64 - self.bits), np.uint64(1))
        keys = word_ids.copy()
        positions = concat_ranges(0, words.counts)
        for lag in range(1, self.order):
            keys[lag:] |= (word_ids[:-lag] * (positions[lag:] >= lag)) << np.uint64(
                lag * self.bits
            )
        return keys

    def pack(self, kind: str, n: int, table: HashArray) -> pa.RecordBatch:
        key_length = n if kind == GRAMS else n - 1
        first_word = (table.keys >> np.uint64(max(0, key_length - 1) * self.bits)).view(
            np.int64
        )
        last_word = self.last(table.keys, 1).view(np.int64)
        shard_ids = (first_word * self.side >> self.bits) * self.side + (
            last_word * self.side**2 >> self.bits
        ) % self.side
        return table.pack((kind, n), shard_ids)

    def tallies(self, batches: Iterable[pa.RecordBatch]) -> Iterator[HashArray]:
        """Yield partial counts of the highest-order n-grams, flushing periodically to bound memory use."""
        buffer: list[np.ndarray] = []
        for chunk in iter_chunks(batches):
            buffer.append(self.grams(TextBatch.of(chunk["text"]).words()))
            if sum(map(len, buffer)) >= TALLY_WORDS:
                partial_counts = HashArray.tally(np.concatenate(buffer))
                buffer = []
                yield partial_counts
        if buffer:
            yield HashArray.tally(np.concatenate(buffer))

    def settle(self, order: int, shard: pa.Table) -> Iterator[pa.RecordBatch]:
        """Merge a shard's partial counts. N-gram counts of ``order`` are then final, so emit their derived tables."""
        (((kind, n), table),) = unpack_tables(shard).items()
        if kind == GRAMS and n == order:
            counts = table.counts[:, 0]
            retained = counts >= self.min_counts[n - 1]
            contexts, offsets = np.unique(self.context(table.keys), return_index=True)
            stats = (
                counts,
                counts * ~retained,
                retained & (counts == 1),
                retained & (counts == 2),
                retained & (counts > 2),
            )
            context_stats = np.column_stack(
                [np.add.reduceat(stat, offsets, dtype=np.int64) for stat in stats]
            )
            yield self.pack(CONTEXTS, n, HashArray(contexts, context_stats))
            counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[None, 1:]
            yield self.pack(SPECTRUM, n, HashArray(_SINGLETON_KEY, counts_of_counts))
            if n > 1:
                yield self.pack(
                    GRAMS, n - 1, HashArray.tally(self.last(table.keys, n - 1))
                )
            table = table.where(retained)
        elif kind == CONTEXTS:
            table = table.where(table.counts[:, 0] > table.counts[:, 1])
        yield self.pack(kind, n, table)

    def requests(self, block: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the lookup keys needed to score a block of documents."""
        for partial_counts in self.tallies(block.to_batches()):
            for n in range(1, self.order + 1):
                ngrams = self.last(partial_counts.keys, n)
                for kind, keys in (
                    (GRAMS, ngrams),
                    (CONTEXTS, self.context(ngrams)),
                    (SPECTRUM, _SINGLETON_KEY),
                ):
                    yield self.pack(kind, n, HashArray.tally(keys))

    def probabilities(
        self, tables: dict[TableKey, HashArray], keys: np.ndarray
    ) -> np.ndarray:
        """Return P(last word | context) per n-gram. Order 0 is uniform over the vocabulary plus an unknown token."""
        if (SPECTRUM, 1) not in tables:
            return np.full(len(keys), np.nan)
        probs = np.full(len(keys), 1 / (tables[SPECTRUM, 1].counts.sum() + 1))
        for n in (n for n in range(1, self.order + 1) if (CONTEXTS, n) in tables):
            ngrams = self.last(keys, n)
            discount = discounts(tables[SPECTRUM, n].counts[0])
            counts = tables[GRAMS, n].get(ngrams)[:, 0] if (GRAMS, n) in tables else 0
            context_stats = tables[CONTEXTS, n].get(
                self.context(ngrams) if n > 1 else _SINGLETON_KEY
            )
            total = context_stats[:, 0]
            backoff_mass = context_stats[:, 1] + context_stats[:, 2:] @ discount[1:]
            np.divide(
                counts - discount[np.minimum(counts, 3)] + backoff_mass * probs,
                total,
                out=probs,
                where=total > 0,
            )
        return probs

    def perplexities(
        self, tables: dict[TableKey, HashArray], words: WordSlices
    ) -> pa.Array:
        neg_log_probs = -np.log2(self.probabilities(tables, self.grams(words)))
        values = np.exp2(words.sum_by_text(neg_log_probs) / np.maximum(words.counts, 1))
        return pa.array(values, mask=np.isnan(values) | (words.counts == 0))


def _lookup_shard_entries(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each block's requested keys in one shard. The output ``shard`` column holds the requesting block's ID."""
    if not len(requests) or not len(shard):
        return to_packed_table([])
    ((table_key, table),) = unpack_tables(shard).items()
    keys = unpack_keys(requests)
    block_ids = np.repeat(requests["block"].to_numpy(), requests["entries"].to_numpy())
    counts = table.get(keys)
    found = counts.any(axis=1)
    return to_packed_table(
        [HashArray(keys, counts).where(found).pack(table_key, block_ids[found])]
    )


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney model, stored as packed hash arrays in ``shards``."""

    shards: DataFrame
    layout: _NgramKeyLayout

    @staticmethod
    def count(docs: DataFrame, min_counts: Sequence[int] = (2, 4)) -> KneserNeyModel:
        """Train a model on the whitespace-tokenized ``text`` of all rows, including duplicates.

        ``min_counts`` gives a pruning threshold per order, so its length (1 to 3) is the model order. N-grams below
        the threshold contribute to all totals and discounts but are not stored: their probability mass goes to the
        next lower order. Pruning also prevents a text from scoring well on its own n-grams. Words are identified by
        26-bit hashes, or 21-bit hashes in a trigram model.
        """
        if not 1 <= len(min_counts) <= 3:
            raise ValueError("the order of the model must be 1, 2 or 3")
        layout = _NgramKeyLayout(
            tuple(min_counts),
            math.ceil(math.sqrt(_total_text_bytes(docs) / SHARD_TEXT_BYTES)),
        )

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                layout.pack(GRAMS, layout.order, table)
                for table in layout.tallies(batches)
            )

        def aggregate_shards(df: DataFrame, order: int) -> DataFrame:
            by_shard = spread_out(df, *SHARD_KEY).groupBy(*SHARD_KEY)
            return by_shard.applyInArrow(
                lambda shard: to_packed_table(layout.settle(order, shard)),
                PACKED_SCHEMA,
            )

        shards = docs.select("text").mapInArrow(count_ngrams, PACKED_SCHEMA)
        for order in range(layout.order, -1, -1):
            shards = aggregate_shards(shards, order)
        return KneserNeyModel(materialize(shards), layout)

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        annotator: ChunkAnnotator | None = None,
        annotator_schema: str | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns and the per-word ``perplexity`` of each row's ``text``.

        Perplexity is null if the text has no words or the model is empty. An optional ``annotator`` runs in the
        same pass and adds the columns declared in the DDL string ``annotator_schema``.
        """
        layout = self.layout
        added_schema = StructType.fromDDL(
            ", ".join(filter(None, ["perplexity DOUBLE", annotator_schema]))
        )
        arrow_schema = to_arrow_schema(added_schema)
        output_schema = StructType([*docs.select(*keep).schema, *added_schema])
        docs = docs.select(*dict.fromkeys([*keep, "text"]))

        def score_batches(
            batches: Iterable[pa.RecordBatch], model_entries: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            tables = unpack_tables(model_entries)
            for chunk in iter_chunks(batches):
                texts = TextBatch.of(chunk["text"])
                values = [
                    layout.perplexities(tables, texts.words()),
                    *(annotator(texts) if annotator else []),
                ]
                yield build_output_batch(chunk, keep, arrow_schema, values)

        if get_metric(self.shards, "bytes") <= BROADCAST_BYTES:
            broadcast_model = docs.sparkSession.sparkContext.broadcast(
                self.shards.toArrow()
            )
            return docs.mapInArrow(
                lambda batches: score_batches(batches, broadcast_model.value),
                output_schema,
            )

        def build_requests(block: pa.Table) -> pa.Table:
            requests = to_packed_table(layout.requests(block))
            return requests.append_column(
                "block", pa.repeat(block["block"][0], len(requests))
            )

        def score_block(block: pa.Table, model_entries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                score_batches(block.to_batches(), model_entries)
            )

        num_blocks = math.ceil(_total_text_bytes(docs) / BLOCK_TEXT_BYTES)
        blocks = docs.withColumn(
            "block", F.pmod(F.xxhash64(*docs.columns), F.lit(num_blocks))
        ).groupBy("block")
        requests = blocks.applyInArrow(build_requests, f"{PACKED_SCHEMA}, block BIGINT")
        responses = (
            requests.groupBy(*SHARD_KEY)
            .cogroup(self.shards.groupBy(*SHARD_KEY))
            .applyInArrow(_lookup_shard_entries, PACKED_SCHEMA)
        )
        return blocks.cogroup(responses.groupBy("shard")).applyInArrow(
            score_block, output_schema
        )
