"""Train an unpruned Kneser-Ney n-gram model on a full corpus and compute document perplexity.

The model grows with the corpus, so no task ever loads all of it. It is stored as shards of sorted hashes
(``hash_shards``). Texts are grouped into blocks, and n-grams are deduplicated per block before the shuffle. This limits
skew: a frequent phrase puts no more load on its shard than a rare one that appears in every block.

Counting starts at the highest order. Blocks send partial counts to the shards, which aggregate them and assign each
n-gram to one of its source blocks (a "grant"). Only that block counts the n-gram towards its suffix and context at the
next lower order. This yields the continuation counts that Kneser-Ney needs without shuffling the words of any n-gram.

For scoring, blocks send lookup requests for their n-grams, a task memory-maps each shard to serve them, and the blocks
interpolate. Blocks are processed in waves, so requests and responses use far less disk than the model. The training
corpus needs no requests: its partial counts cover the same n-grams, so shards can respond during aggregation.
"""

import json
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brinkwatch.llm import hash_shards, kneser_ney
from brinkwatch.llm.batches import map_slices, configure_allocator, sort_hashes
from brinkwatch.llm.kneser_ney import (
    TokenBlock,
    SmoothingParams,
    is_group_start,
    get_count_names,
)
from brinkwatch.llm.tables import write_bucketed, with_balanced_key, texts
from brinkwatch.runtime import (
    create_scratch_dir,
    temporary_shared_dir,
    shuffles_released,
    written,
)
from brinkwatch.sources import files

ORDER = 3

_ROUTING_FIELDS = {"block": pa.int64(), "shard": pa.int32(), "order": pa.int32()}
_MESSAGE_SCHEMA = pa.schema(
    _ROUTING_FIELDS | hash_shards.HASH_FIELDS | hash_shards.COUNT_FIELDS
)

# Per-shard summary statistics. ``n_1`` to ``n_4`` are the numbers of n-grams with counts 1 to 4.
_SUMMARY_COLUMNS = ("n_grams", "total", "occurrences", "n_1", "n_2", "n_3", "n_4")
_COUNTS_SCHEMA = pa.schema(
    [
        *_MESSAGE_SCHEMA,
        *(pa.field(name, pa.int64()) for name in _SUMMARY_COLUMNS),
        pa.field("kind", pa.string()),
    ]
)

_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens", "n_known"], pa.int64())
    | dict.fromkeys(["unigram_score", "score"], "double")
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing options. These do not affect results.

    A task holds ``block_bytes`` of text, or one shard's n-grams from ``shard_tokens`` tokens. ``waves`` is the number
    of scoring passes for a corpus as large as the training corpus; a smaller corpus uses fewer.
    """

    block_bytes: int = 8 << 20
    shard_tokens: int = 1_500_000
    waves: int = 7


@dataclass(frozen=True)
class Corpus:
    """Token blocks, materialized so that requests and responses refer to the same blocks across retries."""

    blocks: DataFrame
    n_tokens: int
    sizing: PartitionConfig


@dataclass(frozen=True)
class LanguageModel:
    """A model whose n-grams are stored under ``folder``."""

    folder: str
    n_shards: int
    smoothing: SmoothingParams


def _table(schema: pa.Schema, n_rows: int, **columns) -> pa.Table:
    """Build an Arrow table, repeating scalar values in every row and filling missing columns with nulls."""

    def build_column(field: pa.Field) -> pa.Array:
        values = columns.get(field.name)
        return (
            pa.repeat(pa.scalar(values, field.type), n_rows)
            if isinstance(values, int | str | None)
            else values
        )

    return pa.table([build_column(field) for field in schema], schema)


@contextmanager
def tokenized(
    docs: DataFrame, sizing: PartitionConfig = PartitionConfig()
) -> Iterator[Corpus]:
    """Tokenize documents once and yield a corpus that can be reused for fitting and scoring within the context."""
    with temporary_shared_dir(docs.sparkSession) as folder:
        blocks = map_slices(
            texts(docs),
            kneser_ney.tokenize,
            kneser_ney.BLOCK_SCHEMA,
            size=sizing.block_bytes,
        )
        # ``turn`` increments per block and per partition, which distributes blocks evenly across waves.
        blocks = blocks.selectExpr(
            "*",
            f"spark_partition_id() + monotonically_increasing_id() % {1 << 33} AS turn",
        )
        stored = write_bucketed(with_balanced_key(blocks, "block"), "block", folder)
        yield Corpus(stored, stored.agg(F.sum("n_tokens")).first()[0] or 0, sizing)


def _as_corpus(docs: DataFrame | Corpus) -> AbstractContextManager[Corpus]:
    return nullcontext(docs) if isinstance(docs, Corpus) else tokenized(docs)


def _build_messages(
    stored: pa.Table,
    order: int,
    n_shards: int,
    hashes: np.ndarray,
    counts: np.ndarray | None,
) -> pa.Table:
    shards, bounds = hash_shards.split_by_shard(hashes, n_shards)
    payload = hash_shards.pack_hashes(hashes, bounds)
    if counts is not None:
        payload |= hash_shards.pack_counts(counts, bounds)
    return _table(
        _MESSAGE_SCHEMA,
        len(shards),
        block=stored["block"][0].as_py(),
        shard=shards,
        order=order,
        **payload,
    )


def _emit_partial_counts(
    order: int, highest: int, n_shards: int, stored: pa.Table, grants: pa.Table
) -> pa.Table:
    granted_counts = (
        None
        if order == highest
        else hash_shards.unpack_counts(grants.sort_by("shard"), 1).ravel()
    )
    return _build_messages(
        stored, order, n_shards, *TokenBlock(stored).tallies(order, granted_counts)
    )


def _sum_counts(
    messages: pa.Table, sort_indices: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Reorder the partial counts by ``sort_indices`` and sum each group delimited by ``group_starts``."""
    cumulative = (
        hash_shards.unpack_counts(messages, 1)
        .reshape(len(sort_indices), -1)
        .take(sort_indices, axis=0)
    )
    np.cumsum(cumulative, axis=0, dtype=cumulative.dtype, out=cumulative)
    totals = cumulative.take(np.append(group_starts[1:], len(sort_indices)) - 1, axis=0)
    totals[1:] -= totals[:-1]
    return totals


def _reduce_shard(messages: pa.Table, emit_answers: bool) -> pa.Table:
    """Aggregate partial counts into one ``shard`` row with its n-grams and summary statistics.

    Also emit a ``grants`` row and, optionally, an ``answers`` row for each input message.
    """
    configure_allocator()
    hashes, bounds = hash_shards.unpack_hashes(messages)
    hashes, sort_indices = sort_hashes(hashes)
    group_starts = np.flatnonzero(is_first := is_group_start(hashes))
    totals = _sum_counts(messages, sort_indices, group_starts)
    hashes = hashes[group_starts]
    responses = {"grants": np.zeros((len(sort_indices), 1), totals.dtype)}
    responses["grants"].put(sort_indices[group_starts], totals[:, 0])
    if emit_answers:
        group_ids = np.empty(len(sort_indices), np.int32)
        group_ids[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
        responses["answers"] = totals.take(group_ids, axis=0)

    routing = {name: messages[name] for name in _ROUTING_FIELDS}
    response_tables = [
        _table(
            _COUNTS_SCHEMA,
            len(messages),
            kind=kind,
            **routing,
            **hash_shards.pack_counts(values, bounds),
        )
        for kind, values in responses.items()
    ]
    shard_bounds = np.array([0, len(group_starts)])
    counts = totals[:, 0]
    summary = (
        len(counts),
        counts.sum(),
        totals[:, -1].sum(),
        *np.bincount(np.minimum(counts, 5), minlength=6)[1:5],
    )
    shard = _table(
        _COUNTS_SCHEMA,
        1,
        kind="shard",
        shard=routing["shard"][:1],
        **hash_shards.pack_hashes(hashes, shard_bounds),
        **hash_shards.pack_counts(totals, shard_bounds),
        **dict(zip(_SUMMARY_COLUMNS, map(int, summary))),
    )
    return pa.concat_tables([*response_tables, shard])


def _map_blocks_with_responses(
    blocks: DataFrame, responses: DataFrame | None, func, schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each block and its shard responses without shuffling the blocks."""

    def map_without_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stored in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            yield from func(
                pa.table(stored), _MESSAGE_SCHEMA.empty_table()
            ).to_batches()

    if responses is None:
        return blocks.mapInArrow(map_without_responses, from_arrow_schema(schema))
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda stored, messages: func(stored, messages), from_arrow_schema(schema)
    )


@dataclass(frozen=True)
class _NGramCounts:
    """Output of ``_reduce_shard`` for one n-gram order, kept on disk until ``storage`` is closed."""

    rows: DataFrame
    storage: ExitStack

    @property
    def shards(self) -> DataFrame:
        return self.rows.where("kind = 'shard'")

    def replies(self, kind: str) -> DataFrame:
        return self.rows.where(F.col("kind") == kind).select(
            *_ROUTING_FIELDS, *hash_shards.COUNT_FIELDS
        )

    def summary(self) -> Row:
        return (
            self.shards.agg(*(F.sum(name).alias(name) for name in _SUMMARY_COLUMNS))
            .fillna(0)
            .first()
        )


def _count_order(
    messages: DataFrame, n_shards: int, emit_answers: bool, storage: ExitStack
) -> _NGramCounts:
    """Aggregate partial counts into shards and responses, committing both in one write to keep them consistent."""
    path = f"{storage.enter_context(temporary_shared_dir(messages.sparkSession))}/rows"
    by_shard = messages.repartitionById(n_shards, "shard").groupBy("shard")
    counts = by_shard.applyInArrow(
        lambda group: _reduce_shard(group, emit_answers),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    counts.write.parquet(path, partitionBy="kind", compression="zstd")
    return _NGramCounts(
        messages.sparkSession.read.schema(counts.schema).parquet(path), storage
    )


def _count_ngrams(
    corpus: Corpus, order: int, n_shards: int, emit_answers: bool, storage: ExitStack
) -> dict[int, _NGramCounts]:
    """Count the n-grams of every order, from highest to lowest."""
    grants, counts_by_order = None, {}
    for n in range(order, 0, -1):
        messages = _map_blocks_with_responses(
            corpus.blocks,
            grants,
            partial(_emit_partial_counts, n, order, n_shards),
            _MESSAGE_SCHEMA,
        )
        counts_by_order[n] = _count_order(
            messages, n_shards, emit_answers, storage.enter_context(ExitStack())
        )
        grants = counts_by_order[n].replies("grants")
    return counts_by_order


def _estimate_smoothing(summaries: list[Row]) -> SmoothingParams:
    discounts = [
        kneser_ney.estimate_discounts([row.n_1, row.n_2, row.n_3, row.n_4])
        for row in summaries
    ]
    unigrams = summaries[0]
    # Exclude the start marker, which is stored as a context but is not a token.
    n_3_plus = max(0, unigrams.n_grams - 1) - unigrams.n_1 - unigrams.n_2
    return SmoothingParams(
        discounts,
        [unigrams.total, unigrams.n_1, unigrams.n_2, n_3_plus],
        unigrams.occurrences,
    )


def _fit(
    docs: DataFrame | Corpus, order: int, folder: str | None, scoring: bool
) -> tuple[LanguageModel, DataFrame | None]:
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = (docs.blocks if isinstance(docs, Corpus) else docs).sparkSession
    scores = None
    folder = (folder or create_scratch_dir(spark)).rstrip("/")
    with shuffles_released(spark), ExitStack() as storage:
        with _as_corpus(docs) as corpus:
            min_shards = math.ceil(corpus.n_tokens / corpus.sizing.shard_tokens)
            n_shards = max(spark.sparkContext.defaultParallelism, min_shards)
            counts_by_order = (
                _count_ngrams(corpus, order, n_shards, scoring, storage)
                if corpus.n_tokens
                else {}
            )
            summaries = [counts_by_order[n].summary() for n in sorted(counts_by_order)]
            smoothing = _estimate_smoothing(
                summaries or [Row(**dict.fromkeys(_SUMMARY_COLUMNS, 0))] * order
            )
            if scoring:
                responses = [
                    counts.replies("answers") for counts in counts_by_order.values()
                ]
                scores = _compute_scores(
                    corpus.blocks,
                    reduce(DataFrame.unionByName, responses) if responses else None,
                    smoothing,
                )
        # To limit disk usage, decompress shards after the blocks are released and clean up each order before the next.
        for n, counts in counts_by_order.items():
            with counts.storage:
                hash_shards.write_shards(counts.shards, f"{folder}/ngrams/order={n}")
    files.write_marker(
        spark,
        f"{folder}/model.json",
        json.dumps({"n_shards": n_shards, **asdict(smoothing)}),
    )
    return LanguageModel(folder, n_shards, smoothing), scores


def fit_language_model(
    docs: DataFrame | Corpus, order: int = ORDER, folder: str | None = None
) -> LanguageModel:
    """Count all n-grams up to ``order`` in each row's full ``text`` and store the model in a new ``folder``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. N-grams are identified by 64-bit
    hashes and are never pruned. A null or blank text yields only the end token, duplicate rows are each counted, and a
    text larger than the block size gets its own block. Columns other than ``doc_id`` and ``text`` are ignored. Empty
    input produces a model with no tokens. If ``folder`` is omitted, the model lasts until the application exits.
    """
    return _fit(docs, order, folder, scoring=False)[0]


def fit_and_score(
    docs: DataFrame | Corpus, order: int = ORDER, folder: str | None = None
) -> tuple[LanguageModel, DataFrame]:
    """Combine ``fit_language_model`` and ``score_texts`` on the same rows without shuffling their n-grams twice."""
    return _fit(docs, order, folder, scoring=True)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model from ``folder``. Raise ``FileNotFoundError`` if it is missing or incomplete."""
    if not (metadata_json := files.read_marker(spark, f"{folder}/model.json")):
        raise FileNotFoundError(f"There is no complete language model in {folder}")
    metadata = json.loads(metadata_json)
    return LanguageModel(
        folder.rstrip("/"), metadata.pop("n_shards"), SmoothingParams(**metadata)
    )


def _build_lookup_requests(
    model: LanguageModel, stored: pa.Table, _: pa.Table
) -> pa.Table:
    block = TokenBlock(stored)
    orders = range(1, model.smoothing.order + 1)
    return pa.concat_tables(
        _build_messages(stored, order, model.n_shards, block.distinct(order), None)
        for order in orders
    )


def _lookup_counts(
    blocks: DataFrame, model: LanguageModel, sources: DataFrame, n_salts: int
) -> DataFrame:
    """Look up counts for the blocks' n-grams.

    The ``lane`` column salts the shard key to spread the load when a large corpus is scored against a small model.
    """

    def lookup_shard(requests: pa.Table, source: pa.Table) -> pa.Table:
        if not len(requests):
            return _MESSAGE_SCHEMA.empty_table()
        hashes, bounds = hash_shards.unpack_hashes(requests)
        if len(source):
            counts = hash_shards.open_shard(source).tallies_of(hashes)
        else:
            width = len(
                get_count_names(requests["order"][0].as_py(), model.smoothing.order)
            )
            counts = np.zeros((len(hashes), width), np.int64)
        routing = {name: requests[name] for name in _ROUTING_FIELDS}
        return _table(
            _MESSAGE_SCHEMA,
            len(requests),
            **routing,
            **hash_shards.pack_counts(counts, bounds),
        )

    requests = _map_blocks_with_responses(
        blocks, None, partial(_build_lookup_requests, model), _MESSAGE_SCHEMA
    )
    requests = requests.selectExpr(
        "*", f"int(pmod(xxhash64(block), {n_salts})) AS lane"
    )
    sources = sources.selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS lane")
    keys = ("order", "shard", "lane")
    answers = (
        requests.groupBy(*keys)
        .cogroup(sources.groupBy(*keys))
        .applyInArrow(lookup_shard, from_arrow_schema(_MESSAGE_SCHEMA))
    )
    return answers.drop(*hash_shards.HASH_FIELDS)


def _score_block(
    smoothing: SmoothingParams, stored: pa.Table, answers: pa.Table
) -> pa.Table:
    block = TokenBlock(stored)

    def get_counts(order: int) -> np.ndarray:
        width = len(get_count_names(order, smoothing.order))
        if not smoothing.n_tokens:
            return np.zeros((len(block.distinct(order)), width), np.int64)
        return hash_shards.unpack_counts(
            answers.filter(pc.equal(answers["order"], order)).sort_by("shard"), width
        )

    return _table(
        _SCORES_SCHEMA,
        len(block.doc_ids),
        doc_id=block.doc_ids,
        **block.scores(smoothing, get_counts),
    )


def _compute_scores(
    blocks: DataFrame, answers: DataFrame | None, smoothing: SmoothingParams
) -> DataFrame:
    scores = written(
        _map_blocks_with_responses(
            blocks, answers, partial(_score_block, smoothing), _SCORES_SCHEMA
        )
    )
    return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def score_texts(docs: DataFrame | Corpus, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text including its end token, and ``perplexity`` is
    ``10 ** (-score / n_tokens)``. ``unigram_score`` is the log10 probability under a unigram model with add-one
    smoothing, a baseline for the contribution of word order. ``n_known`` counts the tokens seen in the training corpus.

    A null or blank text is scored as just the end token, and a text larger than the block size gets its own block. If
    the model has no tokens, all scores are 0. Null and duplicate IDs pass through, other columns are ignored, and empty
    input produces empty output.
    """
    n_train_tokens = model.smoothing.n_tokens
    wave_scores = []
    with _as_corpus(docs) as corpus, shuffles_released(
        spark := corpus.blocks.sparkSession
    ):
        sources = (
            hash_shards.shard_sources(spark, f"{model.folder}/ngrams")
            if n_train_tokens
            else None
        )
        n_tokens = max(1, corpus.n_tokens)
        sizing = corpus.sizing
        n_waves = math.ceil(
            min(
                sizing.waves * n_tokens / max(n_tokens, n_train_tokens),
                n_tokens / sizing.shard_tokens,
            )
        )
        n_salts = math.ceil(n_tokens / (n_waves * model.n_shards * sizing.shard_tokens))
        for wave_blocks in (
            corpus.blocks.where(f"turn % {n_waves} = {wave_id}")
            for wave_id in range(n_waves)
        ):
            answers = (
                None
                if sources is None
                else _lookup_counts(wave_blocks, model, sources, n_salts)
            )
            wave_scores.append(_compute_scores(wave_blocks, answers, model.smoothing))
    return reduce(DataFrame.unionByName, wave_scores)
