"""Detect benchmark contamination, even when numbers, names and units were changed. Uses only column expressions.

Texts are normalised to templates that replace those values with typed placeholders, and sliding windows over the
templates are joined on their hash. A match must be long enough and have consistent slot bindings: each value in the
item maps to a single value in the document, and distinct names stay distinct.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    get,
    inline,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tracegrade.llm.documents import select_texts_by_id, deduplicate_by_id, exclude_ids
from tracegrade.llm.joins import broadcast_if_small, lookup, stored

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and common units of length, weight, volume, time and money.
NUMBER_WORDS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
)
UNITS = tuple(
    """mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet
    yard yards mile miles mph mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week weeks
    month months year years degree degrees cent cents dollar dollars euro euros percent % $ € £ ¥""".split()
)

# A token is a number, up to three consecutive capitalised words, any other word, or a currency or percent sign.
_CAPITALISED = r"\p{Lu}[\p{Ll}\p{M}][\p{L}\p{M}]*+"
_TOKEN = rf"{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}|[\p{{L}}\p{{M}}]++|\d++(?:[.,]\d++){{0,8}}|[%$€£¥]"


@dataclass(frozen=True)
class TemplateConfig:
    """Window size, match thresholds and vocabularies for template matching."""

    window: int = 8
    min_literals: int = 3
    """A window with fewer literal tokens is too generic, unless its values equal the item's or it extends a match."""
    min_tokens: int = 13
    """Minimum number of item tokens that matching windows must cover. Shorter items must be covered in full."""
    min_consistency: float = 0.8
    number_words: tuple[str, ...] = NUMBER_WORDS
    units: tuple[str, ...] = UNITS


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the longest match for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    The output has both ids, ``first_token`` (position in the document), ``matched_tokens`` out of ``item_tokens``,
    ``consistency``, and ``reparameterised`` (true if any slot value differs). Punctuation and whitespace are ignored,
    and all-lowercase or all-uppercase copies also match.

    Null and empty texts, and texts and items shorter than a window, never match. Long texts are not truncated.
    Rows with a null id are skipped, and documents are deduplicated by id, keeping the maximum text. If an item id is
    duplicated, all of its texts are searched for. Other columns are ignored, and empty input gives an empty result.
    """
    texts = select_texts_by_id(docs)
    index = _build_benchmark_index(benchmark, config)
    hits = lookup(
        _build_windows(_tokenise_texts(texts, config), config),
        index,
        "key",
        spread_by="doc_id",
    )
    same_values = lower(array_join("values", " ")) == col("item_values")
    is_match = (col("template") == col("item_template")) & (
        col("telling") | same_values
    )
    # A regular filter would be pushed into the join, forcing the slices to be computed for every corpus window.
    hits = stored(
        hits.withColumn("at", explode(when(is_match, array("at")))),
        "benchmark-hits",
        heavy=True,
    )
    # Score matches with and without their extensions, so that different values next to a match cannot invalidate it.
    base_hits = hits.withColumns(
        {"lead": lit(0), "extended": explode(lit([False, True]))}
    )
    matches = _chain_hits(
        base_hits.unionByName(_extend_hits(hits, texts, config)), config.window
    )
    best_match = F.max(
        struct(
            "matched_tokens",
            "consistency",
            "item_tokens",
            "first_token",
            "reparameterised",
        )
    )
    longest_matches = matches.groupBy("doc_id", "item_id", "extended").agg(
        best_match.alias("best")
    )
    accepted = longest_matches.filter(
        (
            col("best.matched_tokens")
            >= least("best.item_tokens", lit(config.min_tokens))
        )
        & (col("best.consistency") >= config.min_consistency)
    )
    return (
        accepted.groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Deduplicate by id and drop documents that contain a benchmark item. Keeps all columns and rows with a null id."""
    return exclude_ids(
        deduplicate_by_id(docs), find_contamination(docs, benchmark, config)
    )


def find_unsearchable_items(
    benchmark: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``item_id``, ``text`` and ``reason`` for each ``benchmark`` row that is not fully searchable.

    A corpus with no matches may still contain these items. The reason is ``no_id``, ``no_text``, ``too_short`` (fewer
    tokens than a window), or ``verbatim_only`` (no window has enough literal tokens to match with different values).
    Duplicate rows are all listed, other columns are ignored, and empty input gives an empty result.
    """

    def is_distinctive(_: Column, position: Column) -> Column:
        return _has_enough_literals(
            [get("template", position + offset) for offset in range(config.window)],
            config,
        )

    items = benchmark.select(
        "item_id", "text", to_template(_extract_tokens(), config).alias("template")
    )
    reason = (
        when(col("item_id").isNull(), "no_id")
        .when(col("text").isNull(), "no_text")
        .when(size("template") < config.window, "too_short")
        .when(size(F.filter("template", is_distinctive)) == 0, "verbatim_only")
    )
    return items.select("item_id", "text", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def to_template(tokens: Column, config: TemplateConfig) -> Column:
    """Lowercase an array of tokens, and replace numbers, units and names with their placeholders."""

    def normalise_token(token: Column, lowered: Column) -> Column:
        starts_with_digit = (token >= "0") & (token < ":")
        return (
            when(starts_with_digit | lowered.isin(*config.number_words), NUMBER)
            .when(lowered.isin(*config.units), UNIT)
            .when((token != lowered) & token.rlike(f"^{_CAPITALISED}"), NAME)
            .otherwise(lowered)
        )

    return zip_with(
        tokens, transform(tokens, lambda token: lower(token)), normalise_token
    )


def _extract_tokens() -> Column:
    return regexp_extract_all("text", lit(_TOKEN), 0)


def _has_enough_literals(
    template_tokens: list[Column], config: TemplateConfig
) -> Column:
    # Only placeholders start with "<".
    return (
        sum((~token.startswith("<")).cast("int") for token in template_tokens)
        >= config.min_literals
    )


def _tokenise_texts(texts: DataFrame, config: TemplateConfig) -> DataFrame:
    tokenised = texts.withColumn("tokens", _extract_tokens()).drop("text")
    return tokenised.withColumn("template", to_template(col("tokens"), config))


def _build_windows(tokenised: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return one row per sliding window, with its position ``at``, ``template``, raw ``values`` and hash ``key``.

    ``telling`` flags distinctive windows, those with enough literal tokens. Other windows include their values in the
    join key, to avoid pairing every number sequence in the corpus with every number sequence in the benchmark.
    """
    width = config.window
    last_start = size("template") - width
    exploded = tokenised.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    template_tokens = [get("template", col("at") + offset) for offset in range(width)]
    values = F.slice("tokens", col("at") + 1, width)
    is_distinctive = _has_enough_literals(template_tokens, config)
    return exploded.withColumns(
        {
            "key": xxhash64(
                *template_tokens, when(~is_distinctive, lower(array_join(values, " ")))
            ),
            "telling": is_distinctive,
            "values": values,
            "template": F.slice("template", col("at") + 1, width),
        }
    ).drop("tokens")


def _slot_values(values: str = "values") -> Column:
    """Return lowercased slot values. Names use their last word, as the first may just be the start of a sentence."""
    return transform(values, lambda value: lower(substring_index(value, " ", -1)))


def _build_benchmark_index(benchmark: DataFrame, config: TemplateConfig) -> DataFrame:
    """Index each item's windows in both its original case and lowercase, where no word is treated as a name."""
    case_variants = explode(array(col("text"), lower("text"))).alias("text")
    items = (
        benchmark.filter(col("item_id").isNotNull())
        .select("item_id", case_variants)
        .distinct()
    )
    tokenised = _tokenise_texts(items.withColumn("spelling", xxhash64("text")), config)
    token_structs = arrays_zip(
        col("template").alias("kind"), _slot_values("tokens").alias("slot")
    )
    windows = _build_windows(
        tokenised.withColumns({"item_tokens": size("tokens"), "whole": token_structs}),
        config,
    )
    width, position = config.window, col("at")

    def get_context(step: int, available: Column) -> Column:
        """Return the tokens adjacent windows add on one side of a distinctive window, outwards to the next such one."""

        def is_distinctive(distance: Column | int) -> Column:
            return _has_enough_literals(
                [
                    get("whole", position + step * distance + i)["kind"]
                    for i in range(width)
                ],
                config,
            )

        distinctive_flags = array_append(
            transform(sequence(lit(1), available), is_distinctive), True
        )
        length = array_position(distinctive_flags, True).cast("int") - 1
        tokens = F.slice(
            "whole", position + 1 + (width if step > 0 else -length), length
        )
        return when(
            col("telling") & (available > 0) & ~is_distinctive(1),
            tokens if step > 0 else reverse(tokens),
        )

    index = windows.select(
        "key",
        "item_id",
        "spelling",
        "item_tokens",
        col("at").alias("item_at"),
        col("template").alias("item_template"),
        _slot_values().alias("item_slots"),
        lower(array_join("values", " ")).alias("item_values"),
        get_context(-1, position).otherwise(array()).alias("before"),
        get_context(1, col("item_tokens") - width - position)
        .otherwise(array())
        .alias("after"),
    )
    return stored(index, "benchmark-windows")


def _extend_hits(
    hits: DataFrame, texts: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Extend hits into placeholder-heavy context while the templates match. ``lead`` counts tokens before ``at``."""
    extendable = hits.filter(size("before") + size("after") > 0)
    extendable = stored(
        extendable.groupBy("doc_id").agg(collect_list(struct("*")).alias("hits")),
        "flanked-hits",
    )
    tokenised = _tokenise_texts(
        texts.join(broadcast_if_small(extendable), "doc_id"), config
    )

    def match_context(context: Column, start: Column, step: int) -> Column:
        matches = transform(
            context,
            lambda token, i: token["kind"].eqNullSafe(
                get("template", start + step * i)
            ),
        )
        return F.slice(
            context["slot"],
            1,
            array_position(array_append(matches, False), False).cast("int") - 1,
        )

    def extend_hit(hit: Column) -> Column:
        before = match_context(hit["before"], hit["at"] - 1, -1)
        after = match_context(hit["after"], hit["at"] + config.window, 1)
        start = hit["at"] + 1 - size(before)
        slots = concat(reverse(before), hit["item_slots"], after)
        return (
            hit.withField("template", F.slice("template", start, size(slots)))
            .withField("values", F.slice("tokens", start, size(slots)))
            .withField("item_slots", slots)
            .withField("lead", size(before))
        )

    return tokenised.select(inline(transform("hits", extend_hit))).withColumn(
        "extended", lit(True)
    )


def _chain_hits(hits: DataFrame, width: int) -> DataFrame:
    """Chain windows that follow each other in both the document and the item, and compute metrics for each chain."""
    slots = [
        col("template").alias("kind"),
        col("item_slots").alias("original"),
        _slot_values().alias("found"),
    ]
    bindings = F.filter(
        arrays_zip(*slots), lambda slot: slot["kind"].isin(NUMBER, NAME, UNIT)
    )
    group_keys = ["doc_id", "item_id", "spelling", "item_tokens", "extended"]
    covered = transform(
        "template", lambda _, offset: col("item_at") - col("lead") + offset
    )
    window_spec = Window.partitionBy(*group_keys).orderBy("at", "item_at")
    doc_gap = col("at") - lag("at").over(window_spec)
    item_gap = col("item_at") - lag("item_at").over(window_spec)
    # Another occurrence of the item, possibly with different values, starts a new chain.
    is_new_chain = (doc_gap > 4 * width) | ((doc_gap >= width) & (item_gap <= 0))
    chains = (
        hits.select(
            *group_keys,
            "at",
            "item_at",
            "lead",
            covered.alias("covered"),
            bindings.alias("bindings"),
        )
        .withColumn("chain", count_if(is_new_chain).over(window_spec))
        .groupBy(*group_keys, "chain")
        .agg(
            F.min(col("at") - col("lead")).alias("first_token"),
            size(_collect_array_union(col("covered"))).alias("matched_tokens"),
            _collect_array_union(col("bindings")).alias("bindings"),
        )
    )
    has_changes = exists("bindings", lambda slot: slot["original"] != slot["found"])
    return chains.withColumns(
        {
            "consistency": _binding_consistency(col("bindings")),
            "reparameterised": has_changes,
        }
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _binding_consistency(bindings: Column) -> Column:
    """Return the fraction of distinct bindings that have no conflict, or 1 if there are no slots."""

    def conflicts(binding: Column, other: Column) -> Column:
        same_original = binding["original"] == other["original"]
        same_found = binding["found"] == other["found"]
        merges_names = (binding["kind"] == NAME) & same_found & ~same_original
        return (binding["kind"] == other["kind"]) & (
            (same_original & ~same_found) | merges_names
        )

    consistent = F.filter(
        bindings,
        lambda binding: ~exists(bindings, lambda other: conflicts(binding, other)),
    )
    return coalesce(try_divide(size(consistent), size(bindings)), lit(1.0))
