"""Quality rules that compare a document's distributions with per-language references.

Prose in a given language has a typical distribution of character classes and common words. Tables,
all-caps text, keyword lists and noise deviate from it. Each document is compared with the nearest
language's reference using the Jensen-Shannon distance of both histograms.

References are fitted in a single scan of the corpus. Applying the rules is then a map-only step.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    percentile,
    row_number,
    sort_array,
    struct,
)

from lotwatch.llm.batches import (
    Columns,
    histograms,
    map_texts_to_struct,
    flat_map_texts,
)
from lotwatch.llm.rows import collect_languages, with_struct_fields
from lotwatch.llm.statistics import (
    CHARACTER_CLASSES,
    SPACE,
    SYMBOL,
    count_character_classes,
    count_duplicate_lines,
    count_repeated_words,
)
from lotwatch.llm.words import ALPHANUMERIC, split_words
from lotwatch.session import materialize

# Character class proportions are quantized to this many steps, so medians can be computed exactly.
_PROPORTION_STEPS = 1000
# Word counts are pre-aggregated over this many bytes of text before Spark sums them.
_COUNT_BATCH_BYTES = 8 << 20

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, nearest_lang string, class_distance double,
    word_distance double
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 (identical histograms) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    min_class_sample: int = 100
    """Minimum number of characters for the character class check to apply."""
    min_word_sample: int = 50
    """Minimum number of words for the common word check to apply."""


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions of character classes and common words for one language."""

    lang: str
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray
    """Relative frequency of each common word, with a final bin for all other words."""


def fit_references(
    docs: DataFrame,
    n_common: int = 30,
    min_words: int = 1000,
    max_languages: int = 1000,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` (``und`` if null) with at least ``min_words`` total words.

    Character class proportions are medians over documents, which makes them robust to outliers.
    Ties in word frequency are broken lexicographically. Null and empty texts are ignored.
    """
    schema = "word string, character_class int, share int, n long"
    lang = coalesce("lang", lit("und")).alias("lang")
    counts = materialize(
        flat_map_texts(docs, lang, _corpus_counts, schema, _COUNT_BATCH_BYTES)
        .groupBy("word", "lang", "character_class", "share")
        .agg(F.sum("n").alias("n"))
    )
    word_counts = counts.filter(col("word").isNotNull())
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    top_words = (
        word_counts.withColumn("rank", rank)
        .filter(col("rank") <= n_common)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "n"))).alias("common"))
    )
    medians = (
        counts.filter(col("word").isNull())
        .groupBy("lang", "character_class")
        .agg(percentile("share", 0.5, col("n")).alias("share"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("character_class", "share"))).alias(
                "medians"
            )
        )
    )
    totals = (
        word_counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .filter(f"total >= {min_words}")
    )
    references = []
    for row in collect_languages(
        totals.join(top_words, "lang").join(medians, "lang"), max_languages
    ):
        common_counts = [word.n for word in row.common]
        references.append(
            LanguageReference(
                row.lang,
                _normalize_counts(np.array([median.share for median in row.medians])),
                [word.word for word in row.common],
                _normalize_counts(
                    np.array([*common_counts, row.total - sum(common_counts)])
                ),
            )
        )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add counts over the full ``text``, distances to the nearest reference and a ``kept`` flag.

    ``base_failed`` flags texts with too few words or too many words in repeated trigrams. Other
    texts are kept unless a distance to ``nearest_lang`` exceeds its threshold after correcting for
    sample size. The result depends only on the text, so duplicate rows get the same result and a
    wrong or null ``lang`` has no effect. Ties for the nearest language go to the first reference.
    Null texts are treated as empty and fail. Without references, the distances are null and only
    the base rules apply.
    """
    return with_struct_fields(
        docs,
        map_texts_to_struct(
            "text", partial(_evaluate_rules, references, rules), _RESULT_SCHEMA
        ),
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of counts and a distribution."""
    probs = _normalize_counts(counts)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _corpus_counts(langs: pa.Array, texts: pa.Array) -> Iterator[Columns]:
    """Yield word counts and each text's quantized character class proportions, per language."""
    for lang in langs.unique():
        lang_texts = texts.filter(pc.equal(langs, lang))
        word, n = (
            split_words(lang_texts, ALPHANUMERIC).to_arrow().value_counts().flatten()
        )
        null_cols = dict.fromkeys(("character_class", "share"), pa.nulls(len(n)))
        yield {
            "lang": pa.repeat(lang, len(n)),
            "word": pc.ascii_rtrim(word, " "),
            "n": n,
            **null_cols,
        }
        class_counts = count_character_classes(lang_texts)
        quantized = np.rint(
            _normalize_counts(class_counts[class_counts.any(axis=1)])
            * _PROPORTION_STEPS
        ).astype(np.int32)
        yield {
            "lang": pa.repeat(lang, quantized.size),
            "word": pa.nulls(quantized.size),
            "character_class": np.tile(
                np.arange(len(CHARACTER_CLASSES)), len(quantized)
            ),
            "share": quantized.ravel(),
            "n": np.ones(quantized.size, np.int64),
        }


def _evaluate_rules(
    references: Sequence[LanguageReference], rules: QualityRules, texts: pa.Array
) -> Columns:
    words = split_words(texts)
    class_counts = count_character_classes(texts)
    n_words = words.per_text
    n_chars = class_counts.sum(axis=1)
    n_repeated = count_repeated_words(words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    base_result = {
        "n_words": n_words,
        "word_chars": n_chars - class_counts[:, SPACE],
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": count_duplicate_lines(texts)[0],
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~base_failed,
    }
    if not references:
        null_cols = ("nearest_lang", "class_distance", "word_distance")
        return base_result | dict.fromkeys(null_cols, pa.nulls(len(texts)))
    class_dist = np.array(
        [jensen_shannon_distance(class_counts, ref.class_shares) for ref in references]
    )
    word_dist = _word_distances(references, texts)
    nearest = np.argmin(class_dist**2 + word_dist**2, axis=0)
    class_dist, word_dist = (
        dist[nearest, np.arange(len(texts))] for dist in (class_dist, word_dist)
    )
    n_bins = np.array([len(ref.word_shares) for ref in references])[nearest]
    class_failed = (
        _correct_sampling_bias(class_dist, n_chars, class_counts.shape[1])
        > rules.max_class_distance
    )
    word_failed = (
        _correct_sampling_bias(word_dist, n_words, n_bins) > rules.max_word_distance
    )
    class_failed &= n_chars >= rules.min_class_sample
    word_failed &= n_words >= rules.min_word_sample
    return base_result | {
        "kept": ~(base_failed | class_failed | word_failed),
        "nearest_lang": pa.array([ref.lang for ref in references]).take(nearest),
        "class_distance": class_dist,
        "word_distance": word_dist,
    }


def _word_distances(
    references: Sequence[LanguageReference], texts: pa.Array
) -> np.ndarray:
    """Return common word distances, with one row per reference and one column per text."""
    words = split_words(texts, ALPHANUMERIC)
    vocab = sorted(
        {word for reference in references for word in reference.common_words}
    )
    padded_vocab = pa.array([f"{word} " for word in vocab], pa.large_string())
    word_ids = (
        pc.index_in(words.to_arrow(), padded_vocab).fill_null(len(vocab)).to_numpy()
    )
    distances = []
    for reference in references:
        n_common = len(reference.common_words)
        bins = np.full(len(vocab) + 1, n_common)
        bins[[bisect_left(vocab, word) for word in reference.common_words]] = range(
            n_common
        )
        counts = histograms(words.owner, bins[word_ids], len(texts), n_common + 1)
        distances.append(jensen_shannon_distance(counts, reference.word_shares))
    return np.array(distances)


def _correct_sampling_bias(
    distance: np.ndarray, sample_size: np.ndarray, n_bins: np.ndarray | int
) -> np.ndarray:
    """Correct a distance for the divergence expected of a same-sized sample from the reference."""
    expected_divergence = (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_size, 1))
    return np.sqrt(np.maximum(distance**2 - expected_divergence, 0))
