"""Exact BPE token counts that skip the merge step wherever possible.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Many
pre-tokens are vocabulary entries, but not every entry is reachable through the merge rules. Each
entry is therefore encoded once up front, and those that yield a single token are counted by lookup.
Only the remaining pre-tokens go through BPE merging, and their counts are cached per worker.
"""

import os
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lotwatch.llm.batches import Columns, map_texts_to_struct
from lotwatch.llm.rows import with_struct_fields
from lotwatch.llm.vocabularies import Vocabulary, load_vocabulary

# Pre-tokens are deduplicated before lookup within each sub-batch of this size.
_SUB_BATCH_BYTES = 4 << 20
# Limits of the per-worker cache: approximate number of entries and maximum pre-token length.
_MEMO_ENTRIES, _MEMO_LENGTH = 500_000, 64


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def count_tokens(docs: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` under a ``.json`` or ``.model`` tokenizer.

    No special tokens are added, and texts are never padded or truncated. Following each library's
    default, a special token string counts as one token for a ``.json`` file and as plain text for
    a ``.model`` file. Null and empty texts have 0 tokens. Rows are counted independently, and empty
    input gives empty output. The tokenizer is loaded on the driver and broadcast along with its
    verified single-token strings.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, find_single_token_strings(vocabulary), {})
    )
    token_counts = map_texts_to_struct(
        "text", partial(_count_batch_tokens, shared), "n_tokens long", _SUB_BATCH_BYTES
    )
    return with_struct_fields(docs, token_counts)


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token in isolation."""
    return frozenset(
        entry for entry in vocabulary.entries() if vocabulary.merged_length(entry) == 1
    )


def count_tokens_per_text(
    vocabulary: Vocabulary,
    single_tokens: frozenset[str],
    cache: dict[str, int],
    texts: pa.Array,
) -> np.ndarray:
    """Return the token count of each text. ``cache`` memoizes pre-token counts across calls."""
    row_indices = np.arange(len(texts))
    segments = texts
    if special_tokens := vocabulary.specials():
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        split = pc.split_pattern_regex(texts, special_pattern)
        row_indices = split.value_parent_indices().to_numpy()
        segments = split.flatten()

    def count_and_cache(pre_token: str) -> int:
        count = vocabulary.merged_length(pre_token)
        if len(pre_token) <= _MEMO_LENGTH:
            cache[pre_token] = count
        return count

    if len(cache) > _MEMO_ENTRIES:
        cache.clear()
    pre_tokens, offsets = vocabulary.pre_tokens(segments)
    encoded = pre_tokens.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    counts = [
        1 if s in single_tokens else cache.get(s) or count_and_cache(s)
        for s in distinct
    ]
    prefix_sums = np.append(
        0, np.cumsum(np.array(counts, np.int32)[encoded.indices.to_numpy()])
    )
    # Every segment of a text except the last is followed by one special token.
    return (
        np.bincount(row_indices, np.diff(prefix_sums[offsets]) + 1).astype(np.int64) - 1
    )


def _count_batch_tokens(shared: Broadcast, texts: pa.Array) -> Columns:
    return {"n_tokens": count_tokens_per_text(*shared.value, texts)}
