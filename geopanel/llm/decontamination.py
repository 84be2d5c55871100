"""Detect benchmark passages in training documents using spaced seeds, in pure Spark SQL.

A seed is the hash of the words selected by a mask at a given position in a text. Since the mask
skips words, a seed tolerates substitutions that would break every contiguous n-gram (Burkhardt and
Kärkkäinen 2003). A shared seed aligns a document with a benchmark item, and the surrounding words
are then compared one by one.

A prompt or boilerplate phrase gives many items the same seed, so comparing each hit with all of
them would amount to a cross join. Instead, a hit is first compared with the root template, which
holds the words common to those items, and a match yields one link to their whole class. Only
unmatched hits are compared with the more specific templates that cover fewer items, and only with
those that share an additional word with the hit.

Words are lowercased runs of letters and digits, so case, punctuation and layout are ignored.
In scripts written without spaces, each character is a word.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.operators import skew
from geopanel.operators.skew import broadcast_if_small, lookup_join, salted_join, spread
from geopanel.storage import checkpoint

# Shorter matches may be coincidental, so they drop a document only if they cover at least half.
MIN_SIGNIFICANT_WORDS = 5
# Maximum number of 64-bit slots in the broadcast Bloom filter, regardless of benchmark size.
FILTER_SLOTS = 1 << 22

# Offsets of the seed's bit fields that select which bits to set in its slot.
_BLOOM_FILTER_SHIFTS = (34, 40, 46, 52)
# Sentinels for positions beyond either end of a text. They differ so that padding never matches.
_DOCUMENT_PADDING, _BLANK = 0, 1
# Unicode blocks for Thai, Lao, Tibetan, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_WORD = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]"
# SQL that hashes each word around a seed, along with its position, into a join key.
_WORD_KEYS = "transform({}, (word, place) -> xxhash64(seed, needed, place, word))"


@dataclass(frozen=True)
class SeedScheme:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions beyond the end of either text count as mismatches. An item shorter than the window
    must appear in full, with one substitution allowed per ``words_per_substitution`` words beyond
    the length of the shortest mask. The default masks are lossless: for any arrangement of
    substitutions, at least one mask placement avoids them all. An item too short for any mask
    uses a contiguous mask of its own length.
    """

    masks: tuple[str, ...] = ("1110111", "111010000011")
    window: int = 16
    substitutions: int = 3
    words_per_substitution: int = 3

    @property
    def mask_words(self) -> int:
        """The length of the shortest mask."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset of a seed within a window, in words."""
        return self.window - self.mask_words


DEFAULT_SCHEME = SeedScheme()


class Overlaps(NamedTuple):
    """Links from documents to item classes, each the set of benchmark items sharing a passage.

    ``links`` has one row per ``doc_id`` and ``item_class``, with the class's lowest ``item_id`` and
    its ``n_items``. ``first_word`` is the zero-based position of the first verified seed in the
    document, and ``matched_words`` counts the words in the best window shared by the whole class.
    ``members`` lists every ``item_id`` in these classes.
    """

    links: DataFrame
    members: DataFrame

    def as_one_table(self) -> DataFrame:
        """Return ``links`` with each class's first document expanded to one row per member."""
        if self.links.filter("n_items > 1").isEmpty():
            return self.links
        first_docs = self.links.groupBy("item_class").agg(
            F.min("doc_id").alias("first_id")
        )
        links = lookup_join(self.links, first_docs, ["item_class"], by=["doc_id"])
        is_first = F.expr("doc_id <=> first_id")
        first_links = links.filter(is_first).drop("item_id")
        expanded = lookup_join(
            self.members, first_links, ["item_class"], by=["item_id"]
        )
        return links.filter(~is_first).unionByName(expanded).select(self.links.columns)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SCHEME
) -> Overlaps:
    """Find the benchmark items each document overlaps, shuffling hits rather than document text.

    Empty tables, null or empty texts, and texts with no letters or digits produce no overlaps.
    Texts are never truncated. Duplicate items belong to the same classes. Rows with the same id,
    or with null ids, are reported as one. Other columns are ignored.
    """
    item_seeds = _build_benchmark_seeds(benchmark, scheme)
    templates = _build_templates(item_seeds, scheme)
    passage_templates = templates.select("passage", "template")
    template_items = lookup_join(
        item_seeds, passage_templates, ["passage"], by=["item_id"]
    )
    template_items = checkpoint(template_items.select("template", "item_id").distinct())
    # Identify the set of items containing a template by a single hash, regardless of its size.
    classes = template_items.groupBy("template").agg(
        F.expr("bit_xor(xxhash64(item_id)) AS item_class"),
        F.expr("min(item_id) AS item_id"),
        F.expr("count(*) AS n_items"),
    )

    match_aggs = F.expr("min(first_word) AS first_word"), F.expr(
        "max(matched_words) AS matched_words"
    )
    matches = (
        _find_verified_hits(documents, templates, scheme)
        .groupBy("doc_id", "template")
        .agg(*match_aggs)
    )
    links = checkpoint(
        lookup_join(checkpoint(matches), classes, ["template"], by=["doc_id"])
        .groupBy("doc_id", "item_id", "n_items", "item_class")
        .agg(*match_aggs, F.min("template").alias("template"))
    )
    class_templates = links.groupBy("item_class").agg(
        F.min("template").alias("template")
    )
    return Overlaps(
        links.select(
            "doc_id", "item_id", "first_word", "matched_words", "n_items", "item_class"
        ),
        salted_join(
            template_items, class_templates, ["template"], by=["item_id"]
        ).select("item_class", "item_id"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = DEFAULT_SCHEME,
    min_significant_words: int = MIN_SIGNIFICANT_WORDS,
) -> DataFrame:
    """Drop rows whose own text has a significant overlap, keeping all columns. Ids may repeat.

    An overlap is significant if it matches at least ``min_significant_words`` or half the document.
    """
    row_key = F.xxhash64(documents["doc_id"], documents["text"])
    templates = _build_templates(_build_benchmark_seeds(benchmark, scheme), scheme)
    hits = _find_verified_hits(
        documents.select(row_key.alias("doc_id"), "text"), templates, scheme
    )
    significant_hits = hits.filter(
        f"matched_words >= least({min_significant_words}, n_words / 2)"
    )
    contaminated = broadcast_if_small(significant_hits.select("doc_id").distinct())
    return documents.join(contaminated, row_key == contaminated["doc_id"], "left_anti")


def _find_verified_hits(
    documents: DataFrame, templates: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Pair each hit with the most general templates for which it has enough ``matched_words``."""
    n_templates, spans, has_non_root = templates.selectExpr(
        "count(*)", "collect_set(span)", "bool_or(NOT is_root)"
    ).first()
    seeds = _generate_seeds(
        documents, "doc_id", scheme, sorted(spans), _DOCUMENT_PADDING
    )
    hits = _apply_bloom_filter(seeds, templates).selectExpr(
        "doc_id",
        "n_words",
        "position AS first_word",
        "seed",
        f"{_context_words_sql(scheme)} AS found",
    )
    if n_templates > skew.BROADCAST_ROWS:
        # A salted join reads its input twice, so checkpoint to avoid rescanning the documents.
        hits = checkpoint(hits)
    roots = templates.filter("is_root").select(
        "seed", "needed", "template", "wanted", "is_shared"
    )
    candidates = lookup_join(
        hits, roots.distinct(), ["seed"], by=["doc_id", "first_word"]
    )
    candidates = candidates.withColumn(
        "matched_words", _count_matched_words("wanted", scheme)
    )
    if has_non_root:
        eligible = checkpoint(
            candidates.filter("is_shared OR matched_words >= needed").drop("wanted")
        )
        candidates = _at_fuller_templates(eligible, templates)
        candidates = candidates.filter(
            _count_matched_words("inherited", scheme) < F.col("needed")
        )
        candidates = candidates.withColumn(
            "matched_words", _count_matched_words("wanted", scheme)
        )
    return candidates.filter("matched_words >= needed")


def _at_fuller_templates(tried: DataFrame, templates: DataFrame) -> DataFrame:
    """Rejoin matched hits to their root; join the rest to more specific templates by word key."""
    word_keys_sql = f"if(is_shared, {_WORD_KEYS.format('found')}, NULL)"
    hit_key_sql = (
        f"explode(if(matched_words >= needed, array(template), {word_keys_sql})) AS key"
    )
    hits = tried.selectExpr("doc_id", "n_words", "first_word", "found", hit_key_sql)
    template_key_sql = "explode(if(is_root, array(template), added_keys)) AS key"
    keyed_templates = templates.selectExpr(
        "template", "needed", "wanted", "inherited", template_key_sql
    )
    return lookup_join(
        hits, keyed_templates.distinct(), ["key"], by=["doc_id", "first_word"]
    )


def _build_templates(item_seeds: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Build each passage's template chain, from its seed's common words to the full passage.

    Each template adds the next most frequent words to its ``inherited`` ones. A hit's first match
    in a chain must depend on an added word, so a join on ``added_keys`` is guaranteed to find it.
    Templates with too few words to ever match are dropped unless they are roots.
    """
    group_keys = ["seed", "needed"]
    passages = item_seeds.drop("item_id").distinct()
    shared_flags = passages.groupBy(*group_keys).agg(
        F.expr("count(*) > 1 AS is_shared")
    )
    passages = checkpoint(
        salted_join(passages, shared_flags, group_keys, by=["passage"])
    )

    word_keys_sql = _WORD_KEYS.format("wanted")
    word_keys = passages.filter("is_shared").selectExpr(
        "passage", f"posexplode({word_keys_sql}) (place, key)"
    )
    word_counts = salted_join(
        word_keys, word_keys.groupBy("key").count(), ["key"], by=["passage"]
    )
    ordered_counts = F.expr(
        "sort_array(collect_list(struct(place, count))).count AS counts"
    )
    counts_sql = "coalesce(counts, array_repeat(1L, size(wanted)))"
    counts = F.expr(
        f"zip_with(wanted, {counts_sql}, (word, n) -> if(word = {_BLANK}, 0, n))"
    )

    def keep_words_sql(condition: str) -> str:
        return f"zip_with(wanted, counts, (word, n) -> if({condition}, word, {_BLANK}))"

    templates = (
        passages.join(
            word_counts.groupBy("passage").agg(ordered_counts), "passage", "left"
        )
        .withColumn("counts", counts)
        .selectExpr("*", "explode(array_distinct(array_remove(counts, 0))) AS level")
        .selectExpr(
            *passages.drop("wanted").columns,
            "level = array_max(counts) AS is_root",
            f"filter({word_keys_sql}, (key, place) -> counts[place] = level) AS added_keys",
            f"{keep_words_sql('n > level')} AS inherited",
            f"{keep_words_sql('n >= level')} AS wanted",
        )
        .withColumn("template", F.xxhash64(*group_keys, "wanted"))
    )
    n_non_blank = _max_window_matches(
        F.expr(f"transform(wanted, word -> word <> {_BLANK})"), scheme
    )
    return checkpoint(
        templates.filter(F.col("is_root") | (n_non_blank >= F.col("needed")))
    )


def _build_benchmark_seeds(benchmark: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Build item passages: a ``seed``, its context (``wanted``) and threshold (``needed``)."""
    substitutions_sql = f"greatest(0, n_words - {scheme.mask_words}) div {scheme.words_per_substitution}"
    min_matches_sql = (
        f"if(n_words < {scheme.window}, n_words - least({substitutions_sql}, {scheme.substitutions}),"
        f" {scheme.window - scheme.substitutions}) AS needed"
    )
    items = spread(benchmark.select("item_id", "text"), "item_id", "text")
    return checkpoint(
        _generate_seeds(
            items, "item_id", scheme, list(range(1, scheme.mask_words)), _BLANK
        )
        .filter(f"span = least(n_words, {scheme.mask_words})")
        .selectExpr(
            "item_id",
            "span",
            "seed",
            f"{_context_words_sql(scheme)} AS wanted",
            min_matches_sql,
        )
        .distinct()
        .withColumn("passage", F.xxhash64("seed", "wanted", "needed"))
    )


def _generate_seeds(
    texts: DataFrame, key: str, scheme: SeedScheme, spans: list[int], padding: int
) -> DataFrame:
    """Generate a ``seed`` for every mask and ``position``, along with the text's padded ``words``.

    A mask requires ``span`` words. Each of ``spans`` below the shortest mask adds a contiguous one.
    """
    masks = [*scheme.masks, *("1" * span for span in spans if span < scheme.mask_words)]
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    left_pad, right_pad = (
        F.array_repeat(F.lit(padding), n) for n in (scheme.reach, scheme.window)
    )
    mask_spans = ", ".join(str(min(len(mask), scheme.mask_words)) for mask in masks)
    cases = " ".join(
        f"WHEN {index} THEN xxhash64({int(mask, 2)}L, {_seed_words_sql(mask, scheme)})"
        for index, mask in enumerate(masks)
    )
    return (
        texts.select(key, F.concat(left_pad, hashes, right_pad).alias("words"))
        .selectExpr("*", f"posexplode(array({mask_spans})) AS (mask, span)")
        .selectExpr("*", f"size(words) - {scheme.reach + scheme.window} AS n_words")
        .selectExpr(
            "*",
            "explode(if(n_words < span, NULL, sequence(0, n_words - span))) position",
        )
        .selectExpr("*", f"CASE mask {cases} ELSE 0 END AS seed")
    )


def _seed_words_sql(mask: str, scheme: SeedScheme) -> str:
    offsets = (scheme.reach + offset for offset, flag in enumerate(mask) if flag == "1")
    return ", ".join(f"words[position + {offset}]" for offset in offsets)


def _context_words_sql(scheme: SeedScheme) -> str:
    """Return SQL selecting the words of all windows that contain the seed at ``position``."""
    return f"slice(words, position + 1, {scheme.reach + scheme.window})"


def _apply_bloom_filter(seeds: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep the ``seeds`` that pass a blocked Bloom filter built from the benchmark's seeds."""
    slot = F.expr(f"seed & {FILTER_SLOTS - 1}")
    single_bits = (
        F.expr(f"shiftleft(1L, int((seed >> {shift}) & 63))")
        for shift in _BLOOM_FILTER_SHIFTS
    )
    bits = reduce(lambda left, right: left.bitwiseOR(right), single_bits)
    slots = templates.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("set_bits"))
    might_contain = (slot == F.col("slot")) & (
        bits.bitwiseAND(F.bitwise_not("set_bits")) == 0
    )
    return seeds.join(F.broadcast(slots), might_contain)


def _count_matched_words(words_col: str, scheme: SeedScheme) -> Column:
    return _max_window_matches(
        F.expr(f"zip_with(found, {words_col}, (a, b) -> a = b)"), scheme
    )


def _max_window_matches(match_flags: Column, scheme: SeedScheme) -> Column:
    def get_max_matches(flags: Column) -> Column:
        def count_matches(start: Column) -> Column:
            return F.size(F.array_remove(F.slice(flags, start, scheme.window), False))

        return F.array_max(
            F.transform(F.sequence(F.lit(1), F.lit(scheme.reach + 1)), count_matches)
        )

    # Wrap the flags in a single-element array so they are evaluated once, not once per window.
    return F.transform(F.array(match_flags), get_max_matches)[0]
