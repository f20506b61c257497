"""Perplexity scoring with a hierarchical Pitman-Yor bigram model fitted on all training documents.

In the Chinese restaurant franchise representation, each context word has a restaurant whose customers are the tokens
that follow it. Each table contributes one customer to a shared parent restaurant, whose base distribution is uniform
over the vocabulary plus one unknown word. Table counts are sampled with blocked Gibbs sweeps (see ``seating``), and
token probabilities are averaged over the sweeps after burn-in.

The model is fully distributed. Words and bigrams are hash-partitioned into shards. Bigrams are hashed on both words, so
a frequent context is spread across all shards. Each sweep takes two shuffles: bigram shards send their table counts to
the word shards, which resample the parent and return the rates for the next sweep. Only four aggregates are collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.arrays import (
    distinct,
    group_sums,
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_indices,
    assign_hash_partitions,
    sum_by_group_id,
)
from lapsekit.llm.bundles import (
    COUNT_TYPE,
    Inbox,
    build_bundles,
    build_bundle_schema,
    decompress_byte_planes,
    keep,
    apply_per_bundle,
    apply_per_target,
    compute_shard_count,
    compress_byte_planes,
)
from lapsekit.llm.distinct_table import EncodedBlock, map_distinct_words
from lapsekit.llm.scratch import ScratchTable, stored
from lapsekit.llm.seating import draw_tables, log_stirling, draw_table_rates
from lapsekit.llm.texts import WHITESPACE_TRANSLATION, Spans, to_utf8_buffer, words

# A block's distinct bigrams and their counts in its training documents.
PAIR_FIELDS = dict.fromkeys(["left", "right", "occurrences"], COUNT_TYPE)
# A shard's repeated bigrams, as indices into the word IDs in "named". A singleton bigram always has exactly one table,
# so it is emitted once as a fixed count and never resampled.
SEATING_FIELDS = dict.fromkeys(["named", "context", "dish", "customers"], COUNT_TYPE)
FIXED_TABLE_FIELDS = dict.fromkeys(
    ["fixed_word", "fixed_in_context", "fixed_serving"], COUNT_TYPE
)
OPEN_TABLE_FIELDS = dict.fromkeys(
    ["open_word", "open_in_context", "open_serving"], COUNT_TYPE
)
# State accumulated after burn-in. Per bigram: the total number of tables beyond the first. Per word and sweep: the
# table count of its context restaurant, and its customer and table counts in the parent.
PAIR_SAMPLE_FIELDS = {"further_tables": COUNT_TYPE}
WORD_SAMPLE_FIELDS = {"word_seatings": COUNT_TYPE}
RATE_FIELDS = {"context_rate": "float", "dish_weight": "float"}
PREDICTION_FIELDS = {
    "customers": COUNT_TYPE,
    "further_tables": COUNT_TYPE,
    "word_seatings": f"array<{COUNT_TYPE}>",
}


@dataclass(frozen=True)
class PitmanYorConfig:
    """Hyperparameters for the context and parent restaurants, and Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength) <= 0
            or self.burn_in < 0
            or self.samples < 1
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in must not be negative"
            )


class ParentStats(NamedTuple):
    """Parent restaurant totals after one sweep. ``weight`` normalizes the sampled word distribution."""

    vocabulary: float
    customers: float
    tables: float
    weight: float


def _tokenize(texts: pa.Array) -> Spans:
    """Split each text into words and append an empty end token, which also serves as the context of first words."""
    word_spans = words(texts, WHITESPACE_TRANSLATION)
    text_ends = to_utf8_buffer(texts)[1][1:]
    insert_at = lengths_to_offsets(word_spans.counts)[1:]
    starts = np.insert(word_spans.starts, insert_at, text_ends)
    ends = np.insert(word_spans.ends, insert_at, text_ends)
    return Spans(word_spans.data, starts, ends, word_spans.counts + 1)


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(mix64(left + 1) + right.view(np.uint64))


def _serialize_block(block: EncodedBlock) -> Iterator[pa.Table]:
    columns = {
        "doc_id": block.doc_ids,
        "training": block.counted,
        "length": block.lengths,
    }
    yield keep(
        block.number,
        **columns,
        positions=compress_byte_planes(block.positions),
        **block.table,
    )


def _extract_block_pairs(block: Inbox) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right word table indices of a block's distinct bigrams, and each token's bigram index."""
    positions = decompress_byte_planes(
        block.column("positions"), block["length"].sum()
    ).astype(np.int64)
    bits = int(positions.max()).bit_length()
    pairs, token_to_pair = distinct(np.roll(positions, 1) << bits | positions)
    return pairs >> bits, pairs & (1 << bits) - 1, token_to_pair


def _sum_pair_counts(
    hashes: np.ndarray, occurrences: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct bigram hashes, their total counts across blocks, and each input row's index into them."""
    encoded = pa.array(hashes).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        sum_by_group_id(inverse, occurrences, len(encoded.dictionary)),
        inverse,
    )


class _FranchiseSampler:
    """Per-block and per-shard sampling and scoring steps. Word ID ``n`` is index ``n // shards`` in shard ``n % shards``."""

    def __init__(self, prior: PitmanYorConfig, shards: int):
        self.prior, self.shards = prior, shards
        self.stirling = log_stirling(prior.discount)
        self.parent_stirling = log_stirling(prior.parent_discount)

    def number_words(
        self, shard_id: int, vocabulary: pa.Array, counts: np.ndarray
    ) -> dict[str, pa.Array]:
        """Assign word IDs by descending frequency, so words unseen in training come last."""
        table = pa.table({"count": counts, "spelling": vocabulary})
        order = pc.sort_indices(
            table, [("count", "descending"), ("spelling", "ascending")]
        ).to_numpy()
        return {
            "word": pa.array(np.argsort(order) * self.shards + shard_id),
            "count": pa.array(counts),
        }

    def report_pairs(self, block: Inbox) -> Iterator[pa.Table]:
        (left, right, token_to_pair), word_ids = (
            _extract_block_pairs(block),
            block["word"],
        )
        left, right = word_ids[left], word_ids[right]
        occurrences = np.bincount(
            token_to_pair[np.repeat(block["training"], block["length"])],
            minlength=len(left),
        )
        shard_ids = assign_hash_partitions(_hash_pairs(left, right), self.shards)
        yield build_bundles(
            block.target, shard_ids, left=left, right=right, occurrences=occurrences
        )

    def _report_tables(
        self,
        shard_id: int,
        columns: dict[str, str],
        word_ids: np.ndarray,
        word_indices: list[np.ndarray],
        table_counts: np.ndarray | None,
    ) -> pa.Table:
        """Bundle each word's table counts as a context and as a dish. ``None`` means one table per bigram."""
        local_indices, target_shards = np.divmod(word_ids, self.shards)
        sums = [
            sum_by_group_id(indices, table_counts, len(word_ids))
            for indices in word_indices
        ]
        return build_bundles(
            shard_id,
            target_shards,
            **dict(zip(columns, [local_indices, *sums], strict=True)),
        )

    def first_seating(self, shard: Inbox) -> Iterator[pa.Table]:
        """Initialize the sampler with one table per bigram, which corresponds to Kneser-Ney smoothing."""
        left, right = shard["left"], shard["right"]
        _, pair_counts, inverse = _sum_pair_counts(
            _hash_pairs(left, right), shard["occurrences"]
        )
        pair_to_row = np.empty(len(pair_counts), np.int64)
        pair_to_row[inverse] = np.arange(len(left))
        singletons = pair_to_row[pair_counts == 1]
        repeated = pair_to_row[pair_counts > 1]
        repeated = repeated[np.lexsort((right[repeated], left[repeated]))]
        for columns, row_indices in (FIXED_TABLE_FIELDS, singletons), (
            OPEN_TABLE_FIELDS,
            repeated,
        ):
            word_ids, word_indices = distinct(
                np.concatenate([left[row_indices], right[row_indices]])
            )
            context, dish = np.split(word_indices, 2)
            yield self._report_tables(
                shard.target, columns, word_ids, [context, dish], None
            )
        yield keep(
            shard.target,
            named=word_ids,
            context=context,
            dish=dish,
            customers=pair_counts[inverse[repeated]],
        )

    def reseat_contexts(
        self, sweep: int, parent_stats: ParentStats, shard: Inbox
    ) -> Iterator[pa.Table]:
        word_ids, context, dish, pair_counts = (shard[name] for name in SEATING_FIELDS)
        context_rate, dish_weight = (
            shard.answers(name, word_ids % self.shards).to_numpy()
            for name in RATE_FIELDS
        )
        rates = (
            context_rate[context].astype(float)
            * dish_weight[dish]
            / parent_stats.weight
        )
        rng = np.random.default_rng([self.prior.seed, sweep, shard.target, 1])
        table_counts = draw_tables(
            pair_counts, rates, self.prior.discount, self.stirling, rng
        )
        yield self._report_tables(
            shard.target, OPEN_TABLE_FIELDS, word_ids, [context, dish], table_counts
        )
        if sweep > self.prior.burn_in:
            prev_extra_tables = shard["further_tables"]
            yield keep(
                shard.target,
                further_tables=table_counts
                - 1
                + (prev_extra_tables if len(prev_extra_tables) else 0),
            )

    def reseat_parent(
        self, sweep: int, prev_stats: ParentStats | None, shard: Inbox
    ) -> Iterator[pa.Table]:
        """Resample the parent with one customer per context table, then sample the shared word distribution."""
        prior = self.prior
        fixed_words = shard["fixed_word"]
        open_words = shard["open_word"]
        n_words = max(fixed_words.max(initial=-1), open_words.max(initial=-1)) + 1
        fixed_sums = {
            name: sum_by_group_id(fixed_words, shard[name], n_words)
            for name in ("fixed_in_context", "fixed_serving")
        }
        context_tables = fixed_sums["fixed_in_context"] + sum_by_group_id(
            open_words, shard["open_in_context"], n_words
        )
        parent_customers = fixed_sums["fixed_serving"] + sum_by_group_id(
            open_words, shard["open_serving"], n_words
        )

        rng = np.random.default_rng([prior.seed, sweep, shard.target, 2])
        if prev_stats is None:
            parent_tables = np.ones(n_words, np.int64)
            base_mass = prior.parent_discount
            yield keep(
                shard.target,
                fixed_word=np.arange(n_words),
                **fixed_sums,
                **{name: shard[name] for name in SEATING_FIELDS},
            )
        else:
            shared_rng = np.random.default_rng([prior.seed, sweep])
            rate = draw_table_rates(
                prev_stats.tables,
                prior.parent_discount,
                prior.parent_strength,
                shared_rng,
            )
            rates = np.full(n_words, rate / (prev_stats.vocabulary + 1))
            base_mass = self._base_mass(prev_stats)
            parent_tables = draw_tables(
                parent_customers,
                rates,
                prior.parent_discount,
                self.parent_stirling,
                rng,
            )
        weights = rng.gamma(
            parent_customers - prior.parent_discount * parent_tables + base_mass
        )
        rates = draw_table_rates(context_tables, prior.discount, prior.strength, rng)
        yield build_bundles(
            shard.target,
            shard.senders("open_word"),
            context_rate=rates[open_words],
            dish_weight=weights[open_words],
        )
        yield keep(
            shard.target,
            sums=np.array(
                ParentStats(
                    n_words, parent_customers.sum(), parent_tables.sum(), weights.sum()
                ),
                float,
            ),
        )
        if sweep > prior.burn_in:
            seatings = np.concatenate(
                [
                    shard["word_seatings"],
                    context_tables,
                    parent_customers,
                    parent_tables,
                ]
            )
            yield keep(
                shard.target,
                word_seatings=seatings,
                further_tables=shard["further_tables"],
            )

    def _base_mass(self, parent_stats: ParentStats) -> float:
        return (
            self.prior.parent_strength
            + self.prior.parent_discount * parent_stats.tables
        ) / (parent_stats.vocabulary + 1)

    def ask(self, block: Inbox) -> Iterator[pa.Table]:
        yield from self.report_pairs(block)
        local_indices, shard_ids = np.divmod(
            block["word"][block["count"] > 1], self.shards
        )
        yield build_bundles(block.target, shard_ids, open_word=local_indices)

    def answer(self, shard: Inbox) -> Iterator[pa.Table]:
        """Look up the sampled counts for the bigrams and words requested by each block."""
        hashes, pair_counts, inverse = _sum_pair_counts(
            _hash_pairs(shard["left"], shard["right"]), shard["occurrences"]
        )
        word_ids = shard["named"]
        seating_indices = find_indices(
            hashes, _hash_pairs(word_ids[shard["context"]], word_ids[shard["dish"]])
        )
        extra_tables = np.append(shard["further_tables"], 0)[seating_indices]
        pair_columns = {
            "customers": pair_counts[inverse],
            "further_tables": extra_tables[inverse],
        }
        yield build_bundles(shard.target, shard.senders("occurrences"), **pair_columns)

        seatings = np.column_stack(
            np.split(shard["word_seatings"], 3 * self.prior.samples)
        )[shard["open_word"]]
        seating_lists = to_list_array(
            seatings.ravel(), np.full(len(seatings), seatings.shape[1])
        )
        yield build_bundles(
            shard.target, shard.senders("open_word"), word_seatings=seating_lists
        )

    def score(
        self,
        parent_samples: list[ParentStats],
        smoothing: float,
        train_tokens: int,
        block: Inbox,
    ) -> Iterator[pa.Table]:
        prior = self.prior
        word_ids = block["word"]
        counts = block["count"]
        lengths = block["length"]
        left, right, token_to_pair = _extract_block_pairs(block)
        shard_ids = assign_hash_partitions(
            _hash_pairs(word_ids[left], word_ids[right]), self.shards
        )
        pair_counts, extra_tables = (
            block.answers(name, shard_ids).to_numpy()
            for name in ("customers", "further_tables")
        )
        mass = pair_counts - prior.discount * (
            np.minimum(pair_counts, 1) + extra_tables / prior.samples
        )

        # Words seen at most once in training have only one possible seating, so they were not looked up.
        seatings = np.tile(counts, (3 * prior.samples, 1))
        sampled_seatings = (
            block.answers("word_seatings", word_ids[counts > 1] % self.shards)
            .flatten()
            .to_numpy()
        )
        seatings[:, counts > 1] = sampled_seatings.reshape(-1, len(seatings)).T
        for parent_stats, (context_tables, parent_customers, parent_tables) in zip(
            parent_samples, np.split(seatings, prior.samples), strict=True
        ):
            parent_probs = (
                parent_customers
                - prior.parent_discount * parent_tables
                + self._base_mass(parent_stats)
            )
            parent_probs /= (
                prior.parent_strength + parent_stats.customers
            ) * prior.samples
            mass += (prior.strength + prior.discount * context_tables)[
                left
            ] * parent_probs[right]

        unigram_total = train_tokens + smoothing * (parent_samples[0].vocabulary + 1)
        pair_metrics = {
            "n_known": counts[right] > 0,
            "unigram_score": np.log10((counts + smoothing) / unigram_total)[right],
            "score": np.log10(np.minimum(mass / (prior.strength + counts[left]), 1.0)),
        }
        doc_columns = {
            "doc_id": block.column("doc_id"),
            "training": block["training"],
            "n_tokens": lengths,
        }
        yield pa.table(
            doc_columns
            | {
                name: group_sums(value[token_to_pair], lengths)
                for name, value in pair_metrics.items()
            }
        )


def _select_bundle_fields(bundles_df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return bundles_df.select("target", "sender", *columns).dropna(
        how="all", subset=list(columns)
    )


def _union_bundles(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _sample_seatings(
    blocks_df: DataFrame, sampler: _FranchiseSampler
) -> tuple[DataFrame, list[ParentStats]]:
    """Run the Gibbs sampler and return the sampled seatings per shard and the parent statistics per sample."""
    sum_exprs = [
        F.coalesce(F.sum(F.col("sums")[i]), F.lit(0.0))
        for i in range(len(ParentStats._fields))
    ]
    state_schema = build_bundle_schema(
        **SEATING_FIELDS,
        **FIXED_TABLE_FIELDS,
        **PAIR_SAMPLE_FIELDS,
        **WORD_SAMPLE_FIELDS,
        **RATE_FIELDS,
        sums="double",
    )

    def update_parent(
        table_counts_df: DataFrame, sweep: int, prev_stats: ParentStats | None
    ) -> tuple[ScratchTable, ParentStats]:
        result = ScratchTable(
            apply_per_target(
                table_counts_df,
                partial(sampler.reseat_parent, sweep, prev_stats),
                state_schema,
            ),
            "seating",
        )
        return result, ParentStats(*result.rows.agg(*sum_exprs).first())

    pairs_df = apply_per_bundle(
        blocks_df, sampler.report_pairs, build_bundle_schema(**PAIR_FIELDS)
    )
    table_counts_df = apply_per_target(
        pairs_df,
        sampler.first_seating,
        build_bundle_schema(
            **SEATING_FIELDS, **FIXED_TABLE_FIELDS, **OPEN_TABLE_FIELDS
        ),
    )
    initial_state, parent_stats = update_parent(table_counts_df, 0, None)
    state = initial_state
    stats_history = []
    seating_df = _select_bundle_fields(initial_state.rows, SEATING_FIELDS)
    for sweep in range(1, sampler.prior.burn_in + sampler.prior.samples + 1):
        prev_state = state
        resample_contexts = partial(sampler.reseat_contexts, sweep, parent_stats)
        sweep_input_df = _union_bundles(
            seating_df,
            _select_bundle_fields(prev_state.rows, RATE_FIELDS | PAIR_SAMPLE_FIELDS),
        )
        table_counts_df = apply_per_target(
            sweep_input_df,
            resample_contexts,
            build_bundle_schema(**OPEN_TABLE_FIELDS, **PAIR_SAMPLE_FIELDS),
        )
        carryover_dfs = _select_bundle_fields(
            initial_state.rows, FIXED_TABLE_FIELDS
        ), _select_bundle_fields(prev_state.rows, WORD_SAMPLE_FIELDS)
        state, parent_stats = update_parent(
            _union_bundles(table_counts_df, *carryover_dfs), sweep, parent_stats
        )
        stats_history.append(parent_stats)
        if prev_state is not initial_state:
            prev_state.discard()
    return (
        _union_bundles(
            seating_df,
            _select_bundle_fields(state.rows, PAIR_SAMPLE_FIELDS | WORD_SAMPLE_FIELDS),
        ),
        stats_history[sampler.prior.burn_in :],
    )


def score_documents(
    docs: DataFrame,
    training: Column,
    prior: PitmanYorConfig = PitmanYorConfig(),
    unigram_smoothing: float = 0.1,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Fit the model on the rows where ``training`` is true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. The output columns are
    ``doc_id, training, n_tokens``; ``n_known``, the number of in-vocabulary tokens; ``unigram_score``, the log10
    probability under an additively smoothed unigram baseline; ``score``, the log10 probability under the Pitman-Yor
    model; ``train_tokens``; and ``perplexity``.

    Null or empty text yields only the end token, and a null training flag is treated as false. Rows are not
    deduplicated for training or scoring, regardless of ``doc_id``. With no training rows, the model contains only the
    unknown word and all scores are 0. Results depend on the seed and ``block_bytes``, but not on row order or
    partitioning.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sampler = _FranchiseSampler(prior, compute_shard_count(docs, block_bytes))
    encoded_df = map_distinct_words(
        docs.select(
            "doc_id", "text", F.coalesce(training, F.lit(False)).alias("counted")
        ),
        cut=_tokenize,
        describe=sampler.number_words,
        columns={"word": COUNT_TYPE, "count": COUNT_TYPE},
        assemble=_serialize_block,
        schema=build_bundle_schema(
            doc_id=id_type,
            training="boolean",
            length="long",
            positions="binary",
            word=COUNT_TYPE,
            count=COUNT_TYPE,
        ),
        shards=sampler.shards,
        block_bytes=block_bytes,
    )
    blocks_df = stored(encoded_df, "numbered-words")
    lengths_df = blocks_df.select(F.inline(F.arrays_zip("training", "length")))
    train_tokens = lengths_df.filter("training").agg(F.sum("length")).first()[0] or 0
    seatings_df, parent_samples = _sample_seatings(blocks_df, sampler)

    requests_df = apply_per_bundle(
        blocks_df, sampler.ask, build_bundle_schema(**PAIR_FIELDS, open_word=COUNT_TYPE)
    )
    responses_df = apply_per_target(
        _union_bundles(requests_df, seatings_df),
        sampler.answer,
        build_bundle_schema(**PREDICTION_FIELDS),
    )
    scores_df = apply_per_target(
        _union_bundles(blocks_df, responses_df),
        partial(sampler.score, parent_samples, unigram_smoothing, train_tokens),
        f"doc_id {id_type}, training boolean, n_tokens long, n_known long, unigram_score double, score double",
    )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scores_df.withColumns(
        {"train_tokens": F.lit(train_tokens).cast("long"), "perplexity": perplexity}
    )
