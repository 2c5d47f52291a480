"""BM25 inverted index over the documents of one shard. Runs locally within a task."""

import numpy as np

from orderstow.llm.ragged import lengths_to_bounds, concat_ranges

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


class Bm25Index:
    def __init__(self, terms: np.ndarray, bounds: np.ndarray):
        """Index every term of every document. Terms are small non-negative integers, such as token ids."""
        doc_lengths = np.diff(bounds)
        self._size = n_docs = len(doc_lengths)
        posting_keys, tf = np.unique(
            terms * np.int64(n_docs) + np.repeat(np.arange(n_docs), doc_lengths),
            return_counts=True,
        )
        posting_terms, self._documents = np.divmod(posting_keys, n_docs)
        self._frequencies = np.bincount(posting_terms)
        self._list_starts = lengths_to_bounds(self._frequencies)
        self._idf = np.log1p(
            (n_docs - self._frequencies + 0.5) / (self._frequencies + 0.5)
        )
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * doc_lengths / doc_lengths.mean()
        )
        self._weights = (
            self._idf[posting_terms]
            * tf
            * (_SATURATION + 1)
            / (tf + length_norm[self._documents])
        )

    def telling_terms(self, document_terms: np.ndarray, top_k: int) -> np.ndarray:
        """Select an indexed document's highest-weighted terms as a query. Terms unique to it get zero weight."""
        terms, tf = np.unique(document_terms, return_counts=True)
        weights = (
            self._idf[terms] * tf / (tf + _SATURATION) * (self._frequencies[terms] > 1)
        )
        return terms[np.argsort(-weights, kind="stable")[:top_k]]

    def scores(self, query_terms: np.ndarray) -> np.ndarray:
        """Score every document using the posting lists of ``query_terms``, which must be distinct and indexed."""
        postings = concat_ranges(
            self._list_starts[query_terms], self._frequencies[query_terms]
        )
        return np.bincount(
            self._documents[postings], self._weights[postings], self._size
        )
