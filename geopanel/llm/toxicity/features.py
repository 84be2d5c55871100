"""Text feature extraction: lowercase words and their prefix stems, written as ``stem*``.

Stems let the model generalise from a few labelled examples to a word's inflections and compounds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geopanel.llm.logistic import SparseMatrix

STEM_LENGTHS = (3, 4, 5, 6, 7)


def count_features(
    texts: pa.Array, vocab: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array]:
    """Return per-text feature counts and the feature names, restricted to ``vocab`` if given."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_indices, features = _extract_token_features(encoded.dictionary)
    names = features.unique() if vocab is None else vocab
    codes = pc.index_in(features, names).fill_null(-1).to_numpy()
    token_indices = token_indices[codes >= 0]
    codes = codes[codes >= 0]

    sizes = np.bincount(token_indices, minlength=len(encoded.dictionary))
    by_token = pa.ListArray.from_arrays(
        np.r_[0, sizes.cumsum()], codes[token_indices.argsort()]
    )
    token_codes = encoded.indices.to_numpy()
    matches = np.flatnonzero(sizes[token_codes])
    columns = by_token.take(token_codes[matches])
    rows = (
        pc.list_parent_indices(tokens)
        .to_numpy()[matches]
        .repeat(sizes[token_codes[matches]])
    )
    n_cols = max(1, len(names))
    cells, counts = np.unique(
        rows * n_cols + columns.flatten().to_numpy(), return_counts=True
    )
    return (
        SparseMatrix(cells // n_cols, cells % n_cols, counts, (len(texts), len(names))),
        names,
    )


def _extract_token_features(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract features from distinct tokens, returning source token indices and the features."""
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(tokens.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    token_indices = pc.list_parent_indices(word_lists).to_numpy()
    words = word_lists.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    source_indices = [token_indices[lengths > 0]]
    features = [words.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        source_indices.append(token_indices[lengths >= length])
        features.append(pc.binary_join_element_wise(stems, "*", ""))
    return np.concatenate(source_indices), pa.concat_arrays(features)
