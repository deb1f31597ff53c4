"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily, from left to right, into the longest phrases that occur in a language's
reference text. The phrase count times the log of the reference length estimates the text's
cross-entropy under that language, and the language with the lowest estimate is predicted. A suffix
automaton of the reference finds each longest match with one transition per byte.

Each language's automaton is built in a separate task from a bounded sample. Prediction is a
map-only step that runs thousands of text segments through an automaton in one vectorized pass.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    xxhash64,
)

from lotwatch.llm.batches import Columns, map_texts_to_struct, offsets_to_row_indices
from lotwatch.llm.rows import collect_languages, with_struct_fields
from lotwatch.llm.words import ALPHANUMERIC, Words, split_words

UNDETERMINED = "und"

# Each segment of this many bytes starts a new phrase, so segments can be parsed in parallel.
# This adds about one extra phrase per segment for each language.
SEGMENT_BYTES = 512

_SUB_BATCH_BYTES = 4 << 20
_LETTERS = ALPHANUMERIC.translate(bytes.maketrans(b"0123456789", b" " * 10))


@dataclass(frozen=True)
class LanguageModel:
    """The reference text length and suffix automaton edges for each language."""

    langs: list[str]
    lengths: list[int]
    edges: list[np.ndarray]


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 400,
    excerpt_chars: int = 160,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model on excerpts from up to ``sample_rows`` texts per ``lang``, sampled by hash.

    ``sample_rows`` and ``excerpt_chars`` bound each language's reference text, so ``max_languages``
    bounds the model size. Rows with a null ``lang`` or no letters in their excerpt are ignored.
    Duplicate rows may be sampled more than once.
    """
    row_hash = xxhash64("doc_id", "text")
    start = pmod(row_hash, greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    excerpt = make_valid_utf8(substring("text", start.cast("int"), excerpt_chars))
    # Keep one row per hash bucket, so no single task processes all candidates for a language.
    bucket = pmod(xxhash64("draw"), lit(sample_rows)).alias("seat")
    automata_df = (
        labelled_df.select("lang", row_hash.alias("draw"), excerpt.alias("excerpt"))
        .filter(col("lang").isNotNull() & col("excerpt").rlike(r"\p{L}"))
        .groupBy(bucket, "lang")
        .agg(F.min(struct("draw", "excerpt"))["excerpt"].alias("excerpt"))
        .groupBy("lang")
        .applyInArrow(_fit_language, "lang string, length long, edges binary")
    )
    rows = collect_languages(automata_df, max_languages)
    edges = [np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in rows]
    return LanguageModel(
        [row.lang for row in rows], [row.length for row in rows], edges
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the whole ``text``, and a ``score`` in [0, 1].

    Case, digits and ASCII punctuation are ignored. The score is the predicted language's softmax
    probability, where each extra phrase makes a language e times less likely. Ties resolve to the
    first language by name. Texts that are null or have no letters get ``und`` with score 0, as do
    all texts if the model has no languages. Predictions depend only on the text, so duplicate rows
    get the same result. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.langs, model.lengths, model.edges)
    )
    output_schema = "lang_pred string, score double"
    return with_struct_fields(
        docs,
        map_texts_to_struct(
            "text",
            partial(_predict_batch, broadcast_model),
            output_schema,
            _SUB_BATCH_BYTES,
        ),
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of ``reference`` and return its (state, byte, next state) edges.

    Paths from state 0 correspond to the substrings of ``reference``.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        max_lengths.append(max_lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][byte]
        if max_lengths[next_state] > max_lengths[state] + 1:
            # Only the shorter substrings of next_state also end here, so split them into a clone.
            transitions.append(dict(transitions[next_state]))
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[next_state])
            clone = suffix_links[next_state] = suffix_links[last] = len(transitions) - 1
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Count phrases in each zero-padded column of bytes. An unknown byte counts as one phrase."""
    state, byte, target = edges.T
    alphabet = np.unique(byte)
    # Transition table columns: padding, any unknown byte, then the alphabet.
    byte_to_column = np.ones(256, np.uint8)
    byte_to_column[0], byte_to_column[alphabet] = 0, np.arange(2, len(alphabet) + 2)
    width = len(alphabet) + 2
    no_match_state = target.max() + 1
    # Each entry is twice the next state's table offset, plus 1 if the byte starts a new phrase.
    default_row = np.full(width, 2 * width * no_match_state + 1, np.int32)
    default_row[0] -= 1
    default_row[byte_to_column[byte[state == 0]]] = 2 * width * target[state == 0] + 1
    transition_table = np.tile(default_row, no_match_state + 1)
    transition_table[state * width + byte_to_column[byte]] = 2 * width * target

    entries = np.full(segments.shape[1], default_row[0])
    phrase_counts = np.zeros_like(entries)
    for current_bytes in segments:
        entries = transition_table.take(
            (entries >> 1) + byte_to_column.take(current_bytes)
        )
        phrase_counts += entries & 1
    return phrase_counts


def _split_alphabetic_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _LETTERS)


def _fit_language(sample: pa.Table) -> pa.Table:
    reference = _split_alphabetic_words(
        sample.sort_by("seat")["excerpt"].combine_chunks().unique()
    ).data
    edges = build_suffix_automaton(reference).tobytes()
    return pa.table(
        {"lang": sample["lang"][:1], "length": [len(reference)], "edges": [edges]}
    )


def _split_into_segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split the normalized texts into zero-padded segments of ``SEGMENT_BYTES`` bytes.

    Return a matrix with one column per segment, and the index of each segment's source text.
    """
    words = _split_alphabetic_words(texts)
    byte_offsets = words.starts[words.bounds]
    segment_offsets = np.append(
        0, np.cumsum(-(-np.diff(byte_offsets) // SEGMENT_BYTES))
    )
    padded = np.zeros(segment_offsets[-1] * SEGMENT_BYTES, np.uint8)
    data = np.frombuffer(words.data, np.uint8)
    for dest_offset, start, end in zip(
        segment_offsets[:-1] * SEGMENT_BYTES,
        byte_offsets[:-1],
        byte_offsets[1:],
        strict=True,
    ):
        padded[dest_offset : dest_offset + end - start] = data[start:end]
    return np.ascontiguousarray(
        padded.reshape(-1, SEGMENT_BYTES).T
    ), offsets_to_row_indices(segment_offsets)


def _predict_batch(model: Broadcast, texts: pa.Array) -> Columns:
    langs, lengths, automata = model.value
    if not langs:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    segments, row_indices = _split_into_segments(texts)
    phrase_counts = [
        np.bincount(row_indices, count_phrases(edges, segments), len(texts))
        for edges in automata
    ]
    # Longer references yield longer matches by chance, but each match takes more bits to encode.
    bits_per_phrase = np.log2(np.maximum(lengths, 256))[:, None]
    costs = np.array(phrase_counts) * bits_per_phrase / bits_per_phrase.mean()
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    lang_indices = np.where(has_letters, costs.argmin(axis=0), len(langs))
    return {
        "lang_pred": pa.array([*langs, UNDETERMINED]).take(lang_indices),
        "score": has_letters / np.exp(costs.min(axis=0) - costs).sum(axis=0),
    }
