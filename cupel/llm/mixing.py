"""Mixing sources to target weights, in blocks of a fixed number of words.

1. Each source's documents are concatenated in hash order and split into blocks.
2. Each output shard samples the number of blocks to draw from each source.
3. A source's draws are indexed across shards and mapped to its blocks through a per-epoch
   pseudorandom permutation, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks on the resulting block index.

Planning uses only document sizes, so text is shuffled only when a caller requests it. All
transformations use built-in functions and all randomness is hash-based, so results are
deterministic across reruns and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, struct

from cupel.functions.expressions import (
    Expr,
    bind,
    comma_separated,
    literal,
    aliased_columns,
    quote_identifier,
)
from cupel.llm.rows import (
    ROW,
    replicate_rows,
    with_duplicate_index,
    pack_rows,
    shuffle_partitions,
    text_digest,
    unpack_rows,
)
from cupel.operators.joins import salted_lookup_join
from cupel.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source is split into 2 ** 12 hash-range buckets, with running sums computed per bucket.
_STRETCH_BITS = 12

_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for mixing `docs`.

    `spans` has one row per document span and assigned slot, with the columns `shard`, `slot` (the
    sort key within the shard), `epoch`, `block`, `offset` (position in the block), `first_word`
    (position in the document) and `taken` (words sampled). An unassigned span has a single row
    with a null shard and 0 words.
    """

    docs: DataFrame
    spans: DataFrame
    identity: Expr
    text: str

    def usage(self) -> DataFrame:
        """Return `id`, `source`, `size`, `source_size`, `target` and words `taken` per input row."""
        metadata_columns = ["id", "source", "size", "source_size", "target"]
        grouped = self.spans.groupBy("identity", "copy", *metadata_columns)
        return grouped.agg(*aliased_columns(taken="sum(taken)")).select(
            *metadata_columns, "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mix with the schema of `docs`, emitting a row once per epoch that samples it.

        Fully sampled texts are unchanged. For partially sampled texts, the sampled words are joined
        with single spaces.
        """
        sampled_df = (
            self.spans.filter("taken > 0")
            .groupBy("identity", "copy", "epoch", "size")
            .agg(
                *aliased_columns(
                    taken="sum(taken)",
                    parts="sort_array(collect_list(struct(first_word, taken)))",
                )
            )
        )
        partial_text = f"array_join({self._part_texts()}, ' ')"
        text = expr(f"IF(taken = size, {ROW}.{self.text}, {partial_text})")
        row = col(ROW).withField(self.text, text)
        return unpack_rows(self._with_rows(sampled_df).select(row.alias(ROW)))

    def blocks(self) -> DataFrame:
        """Return training sequences with `shard`, `slot`, `source`, `size` in words and `text`."""
        span_struct = "struct(first_word, taken, shard, slot, offset)"
        sampled_df = (
            self.spans.filter("taken > 0")
            .groupBy("identity", "copy", "source")
            .agg(*aliased_columns(parts=f"collect_list({span_struct})"))
        )
        spans_with_text = f"arrays_zip(parts, {self._part_texts()})"
        block_text = (
            "array_join(sort_array(collect_list(struct(part.offset, text))).text, ' ')"
        )
        return (
            self._with_rows(sampled_df)
            .selectExpr("source", f"inline({spans_with_text}) AS (part, text)")
            .groupBy("part.shard", "part.slot", "source")
            .agg(*aliased_columns(size="sum(part.taken)", text=block_text))
        )

    def _with_rows(self, sampled_df: DataFrame) -> DataFrame:
        lookup_df = pack_rows(self.docs, identity=self.identity).dropDuplicates(
            ["identity"]
        )
        return salted_lookup_join(
            sampled_df,
            lookup_df,
            ["identity"],
            "inner",
            ["copy"],
            sample_from=self.spans,
        )

    def _part_texts(self) -> Expr:
        span_text = (
            "array_join(slice(words, int(part.first_word) + 1, int(part.taken)), ' ')"
        )
        words = f"regexp_extract_all({ROW}.{self.text}, {literal(WORD_PATTERN)}, 0)"
        return bind("words", words, f"transform(parts, part -> {span_text})")


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    blocks_per_shard: int = 4096,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 0,
) -> Mixture:
    """Plan a mix of `volume` times the total word count, allocated by each `source`'s `weight`.

    Each source and document contributes at most `max_epochs` times its size; the excess is
    redistributed to the other sources by weight. Each source meets its target exactly, rounded to
    a whole word. Only the last block of an epoch or of the target can be partial.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null and
    blank texts have size 0 and are never sampled. Long texts span multiple blocks. Duplicate rows
    and rows with a null id count as separate documents. Empty input yields an empty mix, and other
    columns may have any name.
    """
    if min(max_epochs, block_words, blocks_per_shard) < 1 or volume < 0:
        raise ValueError(
            "Epochs, block size and shard size must be positive, the volume 0 or more"
        )
    other_columns = comma_separated(
        quote_identifier(column) for column in docs_df.columns if column != text
    )
    row_digest = text_digest(
        f"concat(to_json(struct({other_columns})), coalesce({quote_identifier(text)}, ''))"
    )
    sizes_df = docs_df.select(
        *aliased_columns(
            identity=row_digest,
            id=quote_identifier(id_column),
            source=quote_identifier(source),
            size=f"bigint(coalesce(regexp_count({quote_identifier(text)}, {literal(WORD_PATTERN)}), 0))",
        )
    )
    sort_key = f"xxhash64({seed:d}, identity, copy)"
    bucketed_df = with_duplicate_index(sizes_df, "identity").select(
        "*",
        *aliased_columns(
            place=sort_key, stretch=f"shiftright({sort_key}, {64 - _STRETCH_BITS})"
        ),
    )
    bucketed_df = materialize(bucketed_df, "mix-sizes")
    targets_df = materialize(
        _compute_source_targets(bucketed_df, weights_df, volume, max_epochs),
        "mix-targets",
    )
    block_spans_df = _split_into_blocks(bucketed_df, targets_df, block_words)
    slots_df = _assign_slots(
        _shard_counts(targets_df, block_words, blocks_per_shard, seed),
        block_words,
        seed,
    )
    # Force a sort-merge join: Spark sizes the slots before the explode and would broadcast them.
    spans_df = block_spans_df.join(
        slots_df.hint("merge"), ["origin", "block"], "left"
    ).select(
        *["identity", "copy", "id", "source", "size", "source_size", "target"],
        *["shard", "slot", "epoch", "block", "offset", "first_word"],
        *aliased_columns(
            taken="greatest(0L, least(words, coalesce(wanted, 0L) - offset))"
        ),
    )
    return Mixture(
        docs_df, materialize(spans_df, "mix-spans"), row_digest, quote_identifier(text)
    )


def cyclic_weights(
    docs_df: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code-point order, nulls last."""
    cycle_index = f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(cycle)}"
    weight = f"array({comma_separated(f'{float(weight)}D' for weight in cycle)})[{cycle_index}]"
    return (
        docs_df.select(*aliased_columns(source=quote_identifier(source)))
        .distinct()
        .select("*", *aliased_columns(weight=weight))
    )


def permute_index(index: Expr, count: Expr, key: Expr) -> Expr:
    """Map `index` through a pseudorandom permutation of 0 to `count` - 1, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and
    works for any count.
    """
    round_keys = bind(
        "base",
        key,
        f"transform(sequence(1, {_SHUFFLE_ROUNDS}), n -> xxhash64(base, n))",
    )
    partner = f"pmod(shiftright(own_key, 1) - here, {count})"
    step = f"IF(xxhash64(own_key, greatest(here, {partner})) < 0, {partner}, here)"
    return f"aggregate({round_keys}, bigint({index}), (here, own_key) -> {step})"


def _group_by_source(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and `origin`, a struct wrapping the source to form a null-safe join key."""
    return df.groupBy(*aliased_columns(origin="struct(source)"), *keys)


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target word count, plus the sum of all targets.

    Uses water-filling: sources reach their cap in order of size per weight. For each source,
    assuming all earlier ones are capped gives a candidate level (words per unit of weight) for the
    rest. The largest candidate is the correct level.
    """
    ascending_window = "ORDER BY try_divide(source_size, weight) NULLS LAST, origin"
    descending_window = (
        "ORDER BY try_divide(source_size, weight) DESC NULLS FIRST, origin DESC"
    )
    budget = f"{float(volume)}D * sum(source_size) OVER ()"
    capped_words = (
        f"{max_epochs:d} * (sum(source_size) OVER ({ascending_window}) - source_size)"
    )
    level = (
        f"try_divide({budget} - {capped_words}, sum(weight) OVER ({descending_window}))"
    )
    target = f"least({max_epochs:d}D * source_size, weight * coalesce(max(level) OVER (), 0))"
    return (
        _group_by_source(sizes_df)
        .agg(*aliased_columns(source_size="sum(size)"))
        .join(
            _group_by_source(weights_df).agg(
                *aliased_columns(weight="double(max(weight))")
            ),
            "origin",
            "left",
        )
        .withColumn("weight", expr("greatest(weight, 0D)"))
        .withColumn("level", expr(level))
        .select("origin", "source_size", *aliased_columns(target=target))
        .withColumn("all_targets", expr("sum(bigint(round(target))) OVER ()"))
    )


def _split_into_blocks(
    bucketed_df: DataFrame, targets_df: DataFrame, block_words: int
) -> DataFrame:
    """Explode each document into one row per block it overlaps. Empty documents get one row."""
    bucket_offset = "sum(words) OVER (PARTITION BY origin ORDER BY stretch) - words"
    bucket_offsets_df = (
        _group_by_source(bucketed_df, "stretch")
        .agg(*aliased_columns(words="sum(size)"))
        .join(targets_df, "origin")
        .select(
            "origin",
            "stretch",
            "source_size",
            "target",
            *aliased_columns(before=bucket_offset),
        )
    )
    bucket_window = "PARTITION BY origin, stretch ORDER BY place, identity, copy"
    last_word = "start + greatest(size - 1, 0)"
    blocks = (
        f"explode(sequence(start DIV {block_words}, ({last_word}) DIV {block_words}))"
    )
    span_start = f"greatest(start, block * {block_words})"
    return (
        bucketed_df.withColumn("origin", struct("source"))
        .join(bucket_offsets_df, ["origin", "stretch"])
        .withColumn("start", expr(f"before + sum(size) OVER ({bucket_window}) - size"))
        .withColumn("block", expr(blocks))
        .select(
            "*",
            *aliased_columns(
                offset=f"{span_start} - block * {block_words}",
                first_word=f"{span_start} - start",
                words=f"least(start + size, (block + 1) * {block_words}) - {span_start}",
            ),
        )
    )


def _shard_counts(
    targets_df: DataFrame, block_words: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Count the blocks that each shard draws from each source.

    Each block in a source's quota is assigned to a random shard, so the counts are multinomial
    while their totals across shards meet the targets exactly.
    """

    def count_blocks(num_words: Expr) -> Expr:
        return f"(({num_words}) + {block_words - 1}) DIV {block_words}"

    required_blocks = (
        f"quota DIV source_size * per_epoch + {count_blocks('quota % source_size')}"
    )
    quotas_df = targets_df.filter("source_size > 0").select(
        "origin",
        "source_size",
        *aliased_columns(
            quota="bigint(round(target))",
            per_epoch=count_blocks("source_size"),
            shards=f"greatest(1L, ceil(all_targets / {block_words * blocks_per_shard}))",
        ),
    )
    shard = f"pmod(xxhash64({seed:d}, origin, ticket), shards)"
    return (
        replicate_rows(
            quotas_df.withColumn("owed", expr(required_blocks)),
            "owed",
            "ticket",
            "origin",
        )
        .groupBy(
            "origin", "source_size", "quota", "per_epoch", *aliased_columns(shard=shard)
        )
        .agg(*aliased_columns(draws="count(*)"))
    )


def _assign_slots(counts_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per draw, with its block and the source's remaining word quota (`wanted`).

    A source's trailing partial block stays last in every epoch, so the number of words already
    consumed can be derived from the draw index.
    """
    cumulative_draws = "sum(draws) OVER (PARTITION BY origin ORDER BY shard)"
    # A non-nullable join key avoids an inferred null filter that would recompute the permutation.
    block = f"coalesce(IF(number < whole, {permute_index('number', 'whole', 'key')}, number), 0L)"
    return (
        counts_df.withColumn("through", expr(cumulative_draws))
        .repartition(shuffle_partitions(counts_df), "shard", "origin")
        .withColumn("draw", expr("explode(sequence(through - draws, through - 1))"))
        .select(
            "*",
            *aliased_columns(
                epoch="draw DIV per_epoch",
                number="draw % per_epoch",
                whole=f"source_size DIV {block_words}",
                key=f"xxhash64({seed:d}, origin, draw DIV per_epoch)",
            ),
        )
        .select(
            "origin",
            "shard",
            "epoch",
            *aliased_columns(
                slot="xxhash64(key, number)",
                block=block,
                wanted=f"quota - epoch * source_size - number * {block_words}",
            ),
        )
    )
