"""Dense document-level features for the toxicity model.

Word-level features are computed once per distinct word in a batch and then aggregated per
document, so each token costs only a few array lookups.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.arrays import run_starts

FEATURES = (
    "strongest_word",
    "second_strongest_word",
    "lexicon_mass",
    "lexicon_density",
    "insults",
    "insult_density",
    "profanity_density",
    "threat_density",
    "second_person_proximity",
    "second_person_density",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_lexicon_mass",
    "log_words",
)

# Common abusive words in English. The lexicon learned from labels covers other languages.
INSULTS = """
    clown creep cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron
    morons pathetic scum scumbag stupid trash ugly useless vermin worthless
""".split()
PROFANITY = (
    "asshole bastard bitch bullshit crap damn dickhead fuck fucking piss shit".split()
)
THREATS = "choke hang kill murder punch shoot stab strangle".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're du dich dir dein deine euch tu toi vous votre tú usted ustedes
""".split()

# Maps leetspeak characters, used to evade filters, back to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_EDGE_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "«»¿¡“”‘’„…"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"\pL[0-9@$!*._-]+\pL|^[0-9@$]\pL\pL|\pL\pL[0-9@$]$|{_REPEATED_LETTER_PATTERN}"
)

STEM_LENGTHS = (4, 5, 6, 7, 8)
_LISTED_WEIGHT = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Toxicity weights, from 0 to 1, for each of the `terms`.

    A term with a `stem_length` of 0 is a whole word. Other terms are prefixes of longer words.
    """

    terms: pa.Array
    stem_lengths: np.ndarray
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum weight of each word and its stems."""
        max_weights = np.zeros(len(words))
        for stem_length, terms in _terms(words):
            mask = (self.stem_lengths == stem_length) & (self.weights > 0)
            indices = (
                pc.index_in(terms, self.terms.filter(mask)).fill_null(-1).to_numpy()
            )
            max_weights = np.maximum(
                max_weights, np.append(self.weights[mask], 0)[indices]
            )
        return max_weights


class Words:
    """Dictionary-encoded tokens for a batch of texts. The texts must not be null.

    Attributes:
        spelled: The vocabulary of distinct words in their original spelling.
        plain: The vocabulary lowercased, trimmed of surrounding punctuation and deobfuscated.
        is_disguised: Whether each word is obfuscated by leetspeak, separators or repeated letters.
        sequence: The vocabulary index of each token.
        rows: The index of the text that each token belongs to.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.n_texts = len(texts)
        self.spelled = encoded.dictionary
        self.sequence = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()

        lowercased = pc.utf8_lower(pc.utf8_trim(self.spelled, _EDGE_PUNCTUATION))
        is_obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        deobfuscated = [
            _deobfuscate(word) for word in lowercased.filter(is_obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            lowercased, is_obfuscated, pa.array(deobfuscated, lowercased.type)
        )
        self.is_disguised = _to_numpy_mask(is_obfuscated)

    def holders(self, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the document frequency of each candidate lexicon term per `group`.

        A stem is counted once for each distinct word in a text that has that stem.
        """
        n_groups = int(groups.max()) + 1
        words = self.plain.dictionary_encode()
        token_ids = words.indices.to_numpy().astype(np.int64)[self.sequence]
        word_row_keys = np.sort(token_ids * self.n_texts + self.rows)
        word_ids, row_ids = np.divmod(
            word_row_keys[run_starts(word_row_keys)], self.n_texts
        )
        for stem_length, terms in _terms(words.dictionary):
            terms = terms.dictionary_encode()
            term_ids = terms.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
            term_group_keys = (term_ids * n_groups + groups[row_ids])[term_ids >= 0]
            term_group_keys, counts = np.unique(term_group_keys, return_counts=True)
            yield pa.record_batch(
                {
                    "term": terms.dictionary.take(term_group_keys // n_groups),
                    "stem_length": np.full(len(term_group_keys), stem_length),
                    "group": term_group_keys % n_groups,
                    "holders": counts,
                }
            )

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return a matrix of `FEATURES` with one row per text. Texts without words get zeros."""
        is_insult, is_profanity, is_threat, is_second_person = (
            _to_numpy_mask(pc.is_in(self.plain, pa.array(words)))
            for words in (INSULTS, PROFANITY, THREATS, SECOND_PERSON)
        )
        weights = np.maximum(
            lexicon.weigh(self.plain), _LISTED_WEIGHT * (is_insult | is_profanity)
        )
        # The exponent lets one high-confidence word outweigh many low-confidence ones.
        mass = weights**4
        word_lengths = pc.utf8_length(self.plain).to_numpy()
        is_all_caps = _to_numpy_mask(pc.utf8_is_upper(self.spelled)) & (
            word_lengths > 1
        )
        punctuation_counts = pc.utf8_length(self.spelled).to_numpy() - word_lengths
        token_counts = np.diff(np.searchsorted(self.rows, np.arange(self.n_texts + 1)))

        def compute_density(values: np.ndarray) -> np.ndarray:
            return self._total(values) / np.maximum(token_counts, 1)

        strongest, second_strongest = self._two_greatest(weights)
        columns = {
            "strongest_word": strongest,
            "second_strongest_word": second_strongest,
            "lexicon_mass": self._total(mass),
            "lexicon_density": compute_density(mass),
            "insults": self._total(is_insult),
            "insult_density": compute_density(is_insult),
            "profanity_density": compute_density(is_profanity),
            "threat_density": compute_density(is_threat),
            "second_person_proximity": self._proximity(weights, is_second_person),
            "second_person_density": compute_density(is_second_person),
            "capitals_rate": compute_density(is_all_caps),
            "exclamation_rate": compute_density(
                pc.count_substring(self.spelled, "!").to_numpy()
            ),
            "punctuation_rate": compute_density(punctuation_counts),
            "obfuscation_rate": compute_density(self.is_disguised),
            "obfuscated_lexicon_mass": self._total(mass * self.is_disguised),
            "log_words": np.log1p(token_counts),
        }
        return np.column_stack([columns[name] for name in FEATURES]).astype(np.float64)

    def _places(self, values: np.ndarray) -> np.ndarray:
        """Return the positions of tokens whose vocabulary entry has a nonzero value."""
        return np.flatnonzero((values != 0).take(self.sequence))

    def _total(self, values: np.ndarray) -> np.ndarray:
        positions = self._places(values)
        return np.bincount(
            self.rows[positions], values[self.sequence[positions]], self.n_texts
        )

    def _two_greatest(self, weights: np.ndarray) -> np.ndarray:
        positions = self._places(weights)
        row_ids = self.rows[positions]
        token_weights = weights[self.sequence[positions]]
        token_weights = token_weights[np.lexsort((-token_weights, row_ids))]
        ranks = np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids)
        top_weights = np.zeros((2, self.n_texts))
        top_weights[ranks[ranks < 2], row_ids[ranks < 2]] = token_weights[ranks < 2]
        return top_weights

    def _proximity(
        self, weights: np.ndarray, is_second_person: np.ndarray
    ) -> np.ndarray:
        """Return each text's highest ratio of word weight to distance from a second-person word."""
        positions = self._places(weights)
        pronoun_positions = self._places(is_second_person)
        max_scores = np.zeros(self.n_texts)
        next_idx = np.searchsorted(pronoun_positions, positions)
        for neighbour_idx in (next_idx - 1, next_idx) if len(pronoun_positions) else ():
            neighbours = pronoun_positions.take(neighbour_idx, mode="clip")
            scores = weights[self.sequence[positions]] / np.maximum(
                np.abs(neighbours - positions), 1
            )
            row_ids = self.rows[positions]
            np.maximum.at(
                max_scores, row_ids, scores * (self.rows[neighbours] == row_ids)
            )
        return max_scores


def _to_numpy_mask(array: pa.BooleanArray) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def _deobfuscate(word: str) -> str:
    return re.sub(
        r"(.)\1\1+", r"\1", re.sub(r"[*._-]", "", word.translate(_LEETSPEAK_TABLE))
    )


def _terms(words: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield the whole words, then their stems of each length (null unless the word is longer)."""
    word_lengths = pc.utf8_length(words)
    for stem_length in (0, *STEM_LENGTHS):
        terms = pc.utf8_slice_codeunits(words, 0, stem_length) if stem_length else words
        yield stem_length, pc.if_else(
            pc.greater(word_lengths, stem_length), terms, None
        )
