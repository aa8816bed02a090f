"""Mix sources to target weights by sampling fixed-length blocks of words, in pure Spark SQL.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. The output is a sequence of slots, split into shards. Each slot samples a source, so source counts per shard are
   multinomial. Sampling is conditioned on the totals, so small sources meet their targets as closely as large ones.
3. A source's n-th slot gets the n-th block of a pseudorandom permutation of its blocks. Each epoch uses a new
   permutation, so no block repeats until all the others have been used.
4. Slots and blocks are joined by index. Text is extracted only in the final step, and only on request.

The result depends only on IDs, sizes and the seed, so it is deterministic regardless of input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import whitespace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.literals import double, text
from lapsewatch.llm.corpus import WORD_PATTERN, deduplicate_by_id
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.operators.ordered import with_row_number
from lapsewatch.session import checkpoint

_SHUFFLE_ROUNDS = 24
_SLOTS_PER_TASK = 2**20
_WORD_AND_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
_WORD_SLICE_EXPR = "slice(words, int(part.first_word) + 1, int(part.n_words))"
_EXCERPT_EXPR = f"if(part.n_words = size(words), text, btrim(array_join({_WORD_SLICE_EXPR}, ''), {text(whitespace)}))"

# SQL expression for a source's weight. May reference ``source`` and ``source_no`` (its index in code point order).
WeightExpr = str


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings. The mix targets ``budget`` times the corpus word count, up to ``max_epochs`` per source."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 0


def cycle_weights(weights: Sequence[float]) -> WeightExpr:
    """Return SQL that assigns ``weights`` to sources in round-robin order."""
    return f"array({', '.join(map(double, weights))})[int(source_no % {len(weights)})]"


def permute_index(index: str, count: str, key: str) -> str:
    """Return SQL for a pseudorandom permutation of 0 to ``count - 1``, using a swap-or-not shuffle seeded by ``key``.

    Each round pairs every index with its reflection about a random pivot, and one hash bit per pair decides whether
    to swap them. This works for any count and needs no lookup table or sort.
    """
    partner = f"pmod(shiftrightunsigned(xxhash64({key}, turn), 1) - at, {count})"
    should_swap = f"xxhash64({key}, turn, greatest(at, {partner})) < 0"
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (at, turn) -> if({should_swap}, {partner}, at))"


class Mix:
    """A weighted source mix of ``docs``, which must have ``doc_id``, ``text`` and ``source`` columns.

    Sources are indexed in code point order; null is a separate source and sorts last. Null or blank text has size 0
    and is never sampled, nor are sources with size 0 or a null or non-positive weight. Rows with null IDs are
    dropped, and the rest are deduplicated by ID, keeping the text that sorts last. Other columns do not affect
    sampling. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightExpr,
        settings: MixSettings = MixSettings(),
    ):
        self._settings = settings
        self._docs = deduplicate_by_id(docs)
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        doc_sizes = checkpoint(
            self._docs.select(
                "doc_id", F.struct("source").alias("origin"), word_count.alias("size")
            )
        )
        self.sources = _plan_sources(doc_sizes, weights, settings)
        joined = join_lookup_tables(
            doc_sizes, [self.sources.drop("n_blocks", "quota")], ["doc_id"]
        ).drop("origin")
        self._packed = checkpoint(
            _assign_shuffled_offsets(
                joined, ["source_no"], "doc_id", "size", "n_docs", settings.seed
            )
        )
        self.slots = _assign_slots(self.sources, settings)

    def spans(self) -> DataFrame:
        """Return each slot's spans: ``n_words`` of ``doc_id`` starting at ``first_word``, at block ``offset``."""
        block_words = self._settings.block_words
        block_spans = (
            self._packed.filter("size > 0")
            .withColumn(
                "block",
                F.expr(
                    f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
                ),
            )
            .withColumn("from_word", F.expr(f"greatest(start, block * {block_words})"))
            .selectExpr(
                "source_no",
                "block",
                "doc_id",
                "from_word - start AS first_word",
                f"least(start + size, (block + 1) * {block_words}) - from_word AS n_words",
                f"from_word % {block_words} AS offset",
            )
        )
        return self.slots.join(block_spans.hint("merge"), ["source_no", "block"])

    def usage(self) -> DataFrame:
        """Return per-document ``size``, ``source_size``, source ``target`` and words ``taken``, including repeats."""
        sampled_counts = (
            self.spans().groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        )
        return self._packed.join(
            sampled_counts.hint("merge"), "doc_id", "left"
        ).selectExpr(
            "doc_id", "size", "source_size", "target", "coalesce(taken, 0L) AS taken"
        )

    def blocks(self) -> DataFrame:
        """Return training rows: ``shard``, ``slot``, ``source``, ``words``. Only a source's last block may be short."""
        spans = self.spans().withColumn("place", F.struct("shard", "slot", "offset"))
        excerpts = _extract_spans(
            self._docs.select("doc_id", "source", "text"),
            spans,
            WORD_PATTERN,
            _WORD_SLICE_EXPR,
        )
        return (
            excerpts.select(
                "place.shard",
                "place.slot",
                "source",
                F.struct("place.offset", "content").alias("run"),
            )
            .groupBy("shard", "slot", "source")
            .agg(F.expr("flatten(sort_array(collect_list(run)).content) AS words"))
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with a row for each time a document or contiguous span is sampled.

        Fully sampled documents keep their text unchanged, and spans preserve the whitespace between their words.
        """
        running_window = Window.partitionBy("doc_id", "epoch").orderBy("first_word")
        merged_spans = (
            self.spans()
            .repartition("doc_id")
            .withColumn(
                "skipped",
                F.col("first_word")
                + F.col("n_words")
                - F.sum("n_words").over(running_window),
            )
            .groupBy("doc_id", "epoch", "skipped")
            .agg(
                F.min("first_word").alias("first_word"),
                F.sum("n_words").alias("n_words"),
            )
        )
        # Temporarily alias passthrough columns by position to avoid name collisions.
        columns = self._docs.columns
        aliases = [
            name if name in ("doc_id", "text") else f"column_{index}"
            for index, name in enumerate(columns)
        ]
        excerpts = _extract_spans(
            self._docs.toDF(*aliases),
            merged_spans.withColumnRenamed("epoch", "place"),
            _WORD_AND_SPACE_PATTERN,
            _EXCERPT_EXPR,
        )
        return (
            excerpts.withColumn("text", F.col("content"))
            .select(*aliases)
            .toDF(*columns)
        )


def _extract_spans(
    docs: DataFrame, spans: DataFrame, word_pattern: str, content_expr: str
) -> DataFrame:
    """Return one row per span with its ``place`` and ``content``, shuffling and tokenizing each text only once."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("first_word", "n_words", "place")).alias("parts")
    )
    extract_lambda = f"words -> transform(parts, part -> struct(part.place AS place, {content_expr} AS content))"
    excerpts_expr = f"flatten(transform(array(regexp_extract_all(text, {text(word_pattern)}, 0)), {extract_lambda}))"
    return docs.join(spans_by_doc.hint("merge"), "doc_id").selectExpr(
        *docs.columns, f"inline_outer({excerpts_expr})"
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: WeightExpr, settings: MixSettings
) -> DataFrame:
    """Return one row per source with its index, size, target word count and block ``quota``."""
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = with_row_number(
        totals, [F.asc_nulls_last("origin.source")], "source_no", start=0
    )
    sources = sources.withColumn("source", F.col("origin.source")).withColumns(
        {
            "weight": F.expr(f"greatest(double({weights}), 0D)"),
            "cap": F.col("source_size") * settings.max_epochs,
        }
    )
    target_expr = f"least(double(cap), weight * {double(_compute_words_per_weight(sources, settings.budget))})"
    block_words = settings.block_words
    planned = (
        sources.selectExpr(
            "*",
            f"{target_expr} AS target",
            f"ceil(source_size / {block_words}) AS n_blocks",
        )
        .selectExpr("*", "floor(target / greatest(source_size, 1)) AS epochs")
        .selectExpr(
            "*",
            f"epochs * n_blocks + bigint(round((target - epochs * source_size) / {block_words})) AS quota",
        )
    )
    return checkpoint(
        planned.select(
            "origin",
            "source_no",
            "n_docs",
            "source_size",
            "target",
            "n_blocks",
            "quota",
        )
    )


def _compute_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit weight, redistributing excess budget from capped sources until no more reach their cap."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = f"weight > 0 AND cap <= weight * {double(words_per_weight)}"
        n_capped, total_words, capped_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            "sum(source_size)",
            f"sum(if({is_capped}, cap, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _assign_shuffled_offsets(
    df: DataFrame,
    group_cols: list[str],
    key_col: str,
    length_col: str,
    n_items: str,
    seed: int,
) -> DataFrame:
    """Order each group's items pseudorandomly and add their cumulative ``start`` offsets.

    A group of n items is hashed into about sqrt(n) buckets, limiting window partitions to about sqrt(n) rows.
    """
    bucketed = df.withColumn(
        "lane", F.expr(f"pmod(xxhash64({seed}, {key_col}), ceil(sqrt({n_items})))")
    )
    bucket_totals = bucketed.groupBy(*group_cols, "lane").agg(
        F.sum(length_col).alias("total")
    )
    bucket_start = F.sum("total").over(
        Window.partitionBy(F.lit(0), *group_cols).orderBy("lane")
    ) - F.col("total")
    bucket_window = Window.partitionBy(*group_cols, "lane").orderBy(
        F.xxhash64(key_col, F.lit(seed)), key_col
    )
    return (
        bucketed.join(
            bucket_totals.select(
                *group_cols, "lane", bucket_start.alias("lane_start")
            ).hint("merge"),
            [*group_cols, "lane"],
        )
        .withColumn(
            "start",
            F.col("lane_start")
            + F.sum(length_col).over(bucket_window)
            - F.col(length_col),
        )
        .drop("lane", "lane_start")
    )


def _count_shard_slots(
    sources: DataFrame,
    n_slots: int,
    n_sources: int,
    n_partitions: int,
    settings: MixSettings,
) -> DataFrame:
    """Count the slots assigned to each source in each shard.

    Each source gets one index (``ticket``) per block of its quota, and a permutation maps these indices to slots.
    """
    shard_size = settings.shard_blocks
    source_offsets = _assign_shuffled_offsets(
        sources.filter("quota > 0"),
        [],
        "source_no",
        "quota",
        str(n_sources),
        settings.seed,
    )
    return (
        source_offsets.selectExpr("source_no", "start", "start + quota AS end")
        .selectExpr(
            "source_no",
            "end",
            f"explode(sequence(start, end - 1, {shard_size}L)) AS first",
        )
        .repartition(n_partitions, "first")
        .selectExpr(
            "source_no",
            f"explode(sequence(first, least(first + {shard_size}, end) - 1)) AS ticket",
        )
        .selectExpr(
            "source_no",
            f"{permute_index('ticket', f'{n_slots}L', str(settings.seed))} DIV {shard_size} AS shard",
        )
        .groupBy("shard", "source_no")
        .agg(F.count("*").alias("draws"))
    )


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per slot with ``shard``, ``slot`` (index in the shard), ``source_no``, ``epoch`` and ``block``."""
    n_slots, n_sources = sources.selectExpr(
        "coalesce(sum(quota), 0)", "count(*)"
    ).first()
    n_partitions = max(
        sources.sparkSession.sparkContext.defaultParallelism, n_slots // _SLOTS_PER_TASK
    )
    slot_counts = _count_shard_slots(
        sources, n_slots, n_sources, n_partitions, settings
    )
    prior_draws_expr = "sum(draws) OVER (PARTITION BY source_no ORDER BY shard) - draws"
    slot_counts = checkpoint(
        slot_counts.selectExpr("*", f"{prior_draws_expr} AS first_draw")
    )
    block_counts = sources.selectExpr(
        "source_no", "n_blocks", f"source_size DIV {settings.block_words} AS n_full"
    )
    # Keep any short block last in each epoch so that a partial epoch has a known word count.
    block_expr = f"if(nth < n_full, {permute_index('nth', 'n_full', f'{settings.seed}, source_no, epoch')}, nth)"
    shard_window = f"PARTITION BY shard ORDER BY xxhash64({settings.seed}, source_no, draw), source_no, draw"
    return (
        join_lookup_tables(slot_counts, [block_counts], ["shard"])
        .repartition(n_partitions, "shard")
        .selectExpr(
            "*", "explode(sequence(first_draw, first_draw + draws - 1)) AS draw"
        )
        .selectExpr("*", "int(draw DIV n_blocks) AS epoch", "draw % n_blocks AS nth")
        .selectExpr(
            "shard",
            f"row_number() OVER ({shard_window}) - 1 AS slot",
            "source_no",
            "epoch",
            f"{block_expr} block",
        )
    )
