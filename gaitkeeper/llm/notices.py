"""Match passages against licence templates by cosine similarity of sparse TF-IDF vectors.

Terms are word unigrams and bigrams. Inverse document frequencies are computed over the templates
and the current passage only, so scores and matches are independent of other files.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import chain, compress, groupby, pairwise
from typing import NamedTuple

import numpy as np

from gaitkeeper.llm.license_texts import ALL_RIGHTS_RESERVED

UNRECOGNISED = "NOASSERTION"
# A sentence covering this fraction of a template's weight matches regardless of its other terms.
MIN_COVERAGE = 0.8
# Maximum distance between template-matching lines that belong to the same header.
HEADER_GAP = 6

_Term = str | tuple[str, str]
_WORD = re.compile(r"[^\W_]+(?:\.\d+)?")
_COMMENT_MARK = re.compile(r"\s*(?:[#*;%!]|/[/*]|--|<!--)")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])(?:\s*\n|\s+(?=[^\sa-z\d]))|\n[^\w\n]*\n")


class Match(NamedTuple):
    """A licence match; better ones sort higher. `evidence` is similarity times template norm."""

    grants: bool
    evidence: float
    license: str
    similarity: float | None


class LicenseMatcher:
    """Identify the licence a text declares, given (licence, template text) pairs."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_similarity: float
    ) -> None:
        unique_templates = sorted({(name, text) for name, text in templates})
        template_counts = [
            Counter(_unigrams_and_bigrams(_tokenize(text)))
            for _, text in unique_templates
        ]
        self._names = [name for name, _ in unique_templates]
        self._min_similarity = min_similarity
        self._rows = {
            term: row for row, term in enumerate(dict.fromkeys(chain(*template_counts)))
        }
        self._frequencies = np.zeros((len(self._rows), len(unique_templates)))
        for column, term_counts in enumerate(template_counts):
            rows = [self._rows[term] for term in term_counts]
            self._frequencies[rows, column] = _frequencies(term_counts.values())
        self._holders = np.count_nonzero(self._frequencies, axis=1)
        self._weights = np.square(
            self._frequencies * self._rarity(self._holders)[:, None]
        )
        self._totals = self._weights.sum(axis=0)
        # Cosine similarity is at most the square root of the fraction of template weight covered.
        self._needed = self._totals * (max(min_similarity, 0) ** 2 - 1e-6)
        grant_texts = (
            text for name, text in unique_templates if name != ALL_RIGHTS_RESERVED
        )
        self._quotes = set(chain.from_iterable(map(_trigrams, grant_texts)))

        is_unigram = np.array([isinstance(term, str) for term in self._rows], bool)
        self._has_word = (self._frequencies > 0) & is_unigram[:, None]
        is_most_common = is_unigram & (self._holders == self._holders.max(initial=0))
        self._cues = set(compress(self._rows, is_most_common))
        for _, text in unique_templates:
            cased_words = _WORD.findall(text)
            acronyms = filter(_is_acronym, cased_words)
            self._cues.update(word.lower() for word in acronyms if not word.isalpha())
            acronym_pairs = (
                pair for pair in pairwise(cased_words) if all(map(_is_acronym, pair))
            )
            self._cues.update(
                (first.lower(), second.lower()) for first, second in acronym_pairs
            )

    def best(self, text: str, is_license_file: bool = False) -> Match | None:
        """Return the best match, preferring licence grants, then the most matched template text."""
        ranked = (
            [self._ranked_match(text, is_license_file=True)] if is_license_file else []
        )
        if self._may_match(text):
            passages = filter(self._may_match, set(self._passages(text.split("\n"))))
            ranked += map(self._ranked_match, passages)
        return max(filter(None, ranked))[-1] if any(ranked) else None

    def _may_match(self, text: str) -> bool:
        """Return False only if template overlap is too low for any part of the text to match."""
        known_terms = self._rows.keys() & _unigrams_and_bigrams(_tokenize(text))
        has_min_weight = (
            self._weights[[self._rows[term] for term in known_terms]].sum(axis=0)
            >= self._needed
        )
        return bool(
            has_min_weight.any()
            and (has_min_weight & self._is_telling(known_terms)).any()
        )

    def _is_telling(self, known_terms: Collection[_Term]) -> np.ndarray:
        """Check, per template, that the overlap is more than an incidental "mit" or "version 2".

        This requires three of the template's words, half of its weight, or a cue term. Cues are the
        templates' most common word, their acronyms containing a digit (e.g. "GPLv3"), and their
        pairs of consecutive acronyms (e.g. "CC BY").
        """
        rows = [self._rows[term] for term in known_terms]
        has_cue = not self._cues.isdisjoint(known_terms)
        has_half_weight = 2 * self._weights[rows].sum(axis=0) >= self._totals - 1e-6
        return (self._has_word[rows].sum(axis=0) >= 3) | has_half_weight | has_cue

    def _passages(self, lines: list[str]) -> Iterator[str]:
        """Yield all headers, then candidate paragraphs, comment blocks, lines and sentences."""
        yield from self._headers(lines)
        for _, group in groupby(lines, _has_words):
            paragraph = list(group)
            if self._may_match(paragraph_text := "\n".join(paragraph)):
                blocks = (
                    "\n".join(block) for _, block in groupby(paragraph, _is_comment)
                )
                for passage in {paragraph_text, *blocks, *paragraph}:
                    yield passage
                    yield from _SENTENCE_BREAK.split(passage)

    def _headers(self, lines: list[str]) -> Iterator[str]:
        """Yield each run of lines with template trigrams, as is and extended to its block's end."""
        runs: list[list[int]] = []
        for i, line in enumerate(lines):
            if self._quotes.isdisjoint(_trigrams(line)):
                continue
            if runs and i - runs[-1][1] <= HEADER_GAP:
                runs[-1][1] = i
            else:
                runs.append([i, i])
        block_ends: list[int] = []
        for _, block in groupby(
            lines, lambda line: (_has_words(line), _is_comment(line))
        ):
            size = len(list(block))
            block_ends += [len(block_ends) + size] * size
        for first, last in runs:
            yield "\n".join(lines[first : last + 1])
        # Only the first run that ends in a block is extended, which keeps the work linear.
        for end, first in {
            block_ends[last]: first for first, last in reversed(runs)
        }.items():
            yield "\n".join(lines[first:end])

    def _ranked_match(
        self, passage: str, is_license_file: bool = False
    ) -> tuple[bool, float, Match] | None:
        term_counts = Counter(_unigrams_and_bigrams(_tokenize(passage)))
        known_terms = [term for term in term_counts if term in self._rows]
        rows = [self._rows[term] for term in known_terms]
        matched_weights = self._weights[rows].sum(axis=0)
        columns = np.flatnonzero(matched_weights)
        matched_weights = matched_weights[columns]
        total_weights = self._totals[columns]

        idf = self._rarity(self._holders[rows] + 1)
        passage_tfidf = (
            _frequencies(term_counts.pop(term) for term in known_terms) * idf
        )
        oov_tfidf = _frequencies(term_counts.values()) * self._rarity(1)
        template_tfidf = self._frequencies[rows][:, columns] * idf[:, None]
        passage_sq_norm = np.square(passage_tfidf).sum() + np.square(oov_tfidf).sum()
        template_sq_norms = (
            np.square(template_tfidf).sum(axis=0) + total_weights - matched_weights
        )
        # Round so that floating-point summation order does not affect tie-breaking.
        similarities = np.round(
            passage_tfidf
            @ template_tfidf
            / np.sqrt(passage_sq_norm * template_sq_norms),
            9,
        )

        accepted = similarities >= self._min_similarity
        if not _SENTENCE_BREAK.search(passage.strip()):
            accepted |= np.round(matched_weights / total_weights, 9) >= max(
                MIN_COVERAGE, self._min_similarity
            )
        if not is_license_file:
            accepted &= self._is_telling(known_terms)[columns]
        candidates = []
        for i in np.flatnonzero(accepted):
            name = self._names[columns[i]]
            similarity = float(similarities[i])
            grants = name not in (ALL_RIGHTS_RESERVED, UNRECOGNISED)
            evidence = round(similarity * float(template_sq_norms[i]) ** 0.5, 6)
            match = Match(grants, evidence, name, similarity)
            candidates.append(
                (
                    grants,
                    similarity,
                    (grants, round(float(matched_weights[i]), 6), match),
                )
            )
        return max(candidates)[-1] if candidates else None

    def _rarity(self, doc_freq: np.ndarray | int) -> np.ndarray:
        return np.log((len(self._names) + 2) / (doc_freq + 1)) + 1


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower().replace("licenc", "licens"))


def _unigrams_and_bigrams(words: list[str]) -> Iterator[_Term]:
    return chain(words, pairwise(words))


def _trigrams(text: str) -> Iterator[tuple[str, str, str]]:
    words = _tokenize(text)
    return zip(words, words[1:], words[2:])


def _is_acronym(word: str) -> bool:
    return sum(map(str.isupper, word)) > 1


def _has_words(line: str) -> bool:
    return bool(_WORD.search(line))


def _is_comment(line: str) -> bool:
    return bool(_COMMENT_MARK.match(line))


def _frequencies(counts: Iterable[int]) -> np.ndarray:
    return 1 + np.log(np.fromiter(counts, float))
