"""Term extraction from text: lowercase words and the prefix stems shared by inflected forms."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from upledger.llm.pu_learning import SparseRows

NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
STEM_LENGTHS = (4, 5, 6, 7)

# Term counts are normalized to a standard text length. Padding avoids inflating short texts.
STANDARD_WORDS, PADDING_WORDS = 400, 100


class Terms:
    """Terms extracted from an array of non-null texts. Stems end in an asterisk, e.g. ``idio*``."""

    def __init__(self, texts: pa.Array):
        # Regex splitting is slow, so run it only once per distinct whitespace-delimited token.
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(
            pc.utf8_lower(encoded.dictionary), NON_WORD_PATTERN
        )
        words = parts.flatten().dictionary_encode()
        token_words = pa.ListArray.from_arrays(parts.offsets, words.indices).take(
            encoded.indices
        )
        word_ids = token_words.flatten().to_numpy()
        text_ids = (
            tokens.value_parent_indices()
            .take(token_words.value_parent_indices())
            .to_numpy()
        )
        is_word = pc.binary_length(words.dictionary).to_numpy()[word_ids] > 0
        self._words = words.dictionary.cast(pa.string())
        self._word_of = word_ids[is_word]
        self._text_of = text_ids[is_word]
        self._lengths = np.bincount(self._text_of, minlength=len(texts))

    def document_frequencies(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield batches of terms and the number of texts containing each term."""
        for terms in self._terms_of_words():
            encoded = terms.dictionary_encode()
            positions, term_ids = self._places(encoded.indices)
            _, doc_term_ids, _ = _count_pairs(self._text_of[positions], term_ids)
            yield encoded.dictionary, np.bincount(
                doc_term_ids, minlength=len(encoded.dictionary)
            )

    def features(self, vocabulary: pa.Array) -> SparseRows:
        """Return the log-scaled, length-normalized frequency of each vocabulary term per text."""
        positions, term_ids = self._hits(vocabulary)
        return _term_density_matrix(self._text_of[positions], term_ids, self._lengths)

    def passage_features(
        self, vocabulary: pa.Array
    ) -> Iterator[tuple[np.ndarray, SparseRows]]:
        """Yield the source text indices and ``features`` for each batch of passages.

        Passages are the full texts plus their sliding windows of ``STANDARD_WORDS`` words, with 50%
        overlap. Windows truncated at a text boundary are normalized as if they were full length.
        """
        positions, term_ids = self._hits(vocabulary)
        text_ids = np.arange(len(self._lengths))
        hit_text_ids = self._text_of[positions]
        yield text_ids, _term_density_matrix(hit_text_ids, term_ids, self._lengths)
        offsets = positions - _start_offsets(self._lengths)[hit_text_ids]
        widths = np.minimum(self._lengths, STANDARD_WORDS)
        for shift in (0, STANDARD_WORDS // 2):
            n_windows = (self._lengths + shift) // STANDARD_WORDS + 1
            window_ids = (
                _start_offsets(n_windows)[hit_text_ids]
                + (offsets + shift) // STANDARD_WORDS
            )
            yield text_ids.repeat(n_windows), _term_density_matrix(
                window_ids, term_ids, widths.repeat(n_windows)
            )

    def _terms_of_words(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems at each length (null for shorter words)."""
        yield self._words
        word_lengths = pc.utf8_length(self._words)
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self._words, stem_length, 2**31, "*")
            yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)

    def _hits(self, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the positions and term ids of all word and stem matches against ``vocabulary``."""
        matches = [
            self._places(pc.index_in(terms, vocabulary))
            for terms in self._terms_of_words()
        ]
        return tuple(map(np.concatenate, zip(*matches)))

    def _places(self, word_to_term_id: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened positions and term ids of the words that map to a term."""
        term_ids = word_to_term_id.fill_null(-1).to_numpy()[self._word_of]
        positions = np.flatnonzero(term_ids >= 0)
        return positions, term_ids[positions]


def _term_density_matrix(
    passage_ids: np.ndarray, term_ids: np.ndarray, lengths: np.ndarray
) -> SparseRows:
    passage_ids, term_ids, counts = _count_pairs(passage_ids, term_ids)
    values = np.log1p(counts * STANDARD_WORDS / (lengths[passage_ids] + PADDING_WORDS))
    return SparseRows(len(lengths), passage_ids, term_ids, values)


def _count_pairs(row_ids: np.ndarray, term_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (row id, term id) pairs in ascending order, with their counts."""
    n_terms = int(term_ids.max(initial=0)) + 1
    pairs, counts = np.unique(row_ids * n_terms + term_ids, return_counts=True)
    return *np.divmod(pairs, n_terms), counts


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes
