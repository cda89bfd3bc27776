"""Dense feature extraction for toxicity classification."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np

# Common English insults. Lexicons for other words and languages are learned from labelled texts.
INSULTS = (
    "asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak idiot idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes".split()

STEM_LENGTHS = (3, 4, 5, 6, 7)
STRONG_WEIGHT = 0.5
NEARBY_WORDS = 5

FEATURES = (
    "listed_density",
    "weighted_density",
    "strong_word_density",
    "strong_stem_density",
    "weak_density",
    "abusive_density",
    "abusive_words",
    "top_weight",
    "second_person_density",
    "addressed_share",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "masking_rate",
    "stretching_rate",
    "log_words",
)

# Leetspeak characters used to evade filters, and the letters they map to.
_MASKS, _UNMASKED = "013457@$!*", "oieastasi*"
_LETTER = 1
_CAPITAL = 2
_PUNCTUATION = 4
_MASK = 8
_WORD, _STEM, _LISTED, _PRONOUN = 1, 2, 4, 8
_SPACE, _LAST_CODE = ord(" "), 0xFFFF


class Normalizer:
    """Normalizes text to space-delimited lowercase words, decoding leetspeak and collapsing elongated letters."""

    def __init__(self):
        chars = [chr(code_point) for code_point in range(_LAST_CODE + 1)]
        categories = np.array([unicodedata.category(char) for char in chars])
        major_categories = categories.astype("U1")
        char_flags = (
            np.isin(major_categories, ["L", "M"]) * _LETTER
            + (categories == "Lu") * _CAPITAL
        )
        char_flags += np.isin(major_categories, ["P", "S"]) * _PUNCTUATION
        self._classes = char_flags.astype(np.uint8)
        self._plain = np.array([ord(char.lower()[0]) for char in chars], np.uint16)
        for leet_char, letter in zip(_MASKS, _UNMASKED):
            self._classes[ord(leet_char)] |= _MASK
            self._plain[ord(leet_char)] = ord(letter)

    def normalize(self, text: str) -> tuple[np.ndarray, list[float]]:
        """Return the normalized text as UTF-16 code units, and the character-level rates of the original text.

        The rates are the ``FEATURES`` from ``capital_rate`` through ``stretching_rate``.
        """
        code_points = np.minimum(
            np.frombuffer(f"  {text}  ".encode("utf-32-le"), np.uint32), _LAST_CODE
        )
        char_flags = self._classes.take(code_points)
        normalized = self._plain.take(code_points)
        is_letter = (char_flags & _LETTER) > 0
        is_upper = (char_flags & _CAPITAL) > 0
        is_leet = (char_flags[:-1] & _MASK) > 0
        in_word = is_letter.copy()
        # Treat up to two consecutive leetspeak characters as letters when a letter follows.
        for _ in range(2):
            in_word[:-1] |= is_leet & in_word[1:]
        normalized = np.where(in_word, normalized, np.uint16(_SPACE))
        is_repeat = normalized[1:] == normalized[:-1]
        elongations = np.flatnonzero(is_repeat[1:] & is_repeat[:-1] & in_word[2:])
        if len(elongations):
            normalized = np.delete(
                normalized, np.concatenate([elongations + 1, elongations + 2])
            )
        indicators = (
            is_upper,
            is_upper[1:] & is_upper[:-1],
            char_flags & _PUNCTUATION,
            code_points == ord("!"),
            in_word ^ is_letter,
        )
        return normalized, [
            count / len(code_points)
            for count in (*map(np.count_nonzero, indicators), len(elongations))
        ]

    def cues(self, text: str) -> list[str]:
        """Extract candidate lexicon terms: each distinct `` word `` and its shorter `` stem`` prefixes."""
        words = set(self.normalize(text)[0].tobytes().decode("utf-16-le").split())
        stems = {
            word[:length]
            for length in STEM_LENGTHS
            for word in words
            if len(word) > length
        }
        return [f" {word} " for word in words] + [f" {stem}" for stem in stems]


class Featurizer:
    """Computes ``FEATURES`` using a ``lexicon`` that maps terms to weights between 0 and 1."""

    def __init__(
        self,
        normalizer: Normalizer,
        lexicon: Mapping[str, float],
        insults: Iterable[str] = INSULTS,
    ):
        self._normalizer = normalizer
        term_flags = {term: _WORD if term.endswith(" ") else _STEM for term in lexicon}
        for words, flag in (insults, _LISTED), (SECOND_PERSON, _PRONOUN):
            for word in words:
                term_flags[f" {word} "] = term_flags.get(f" {word} ", 0) | flag
        self._automaton = ahocorasick.Automaton()
        for term, flag in term_flags.items():
            self._automaton.add_word(term, (flag, lexicon.get(term, 0.0)))
        self._automaton.make_automaton()

    def features(self, text: str) -> list[float]:
        """Compute the ``FEATURES`` vector for the full text. Densities are per word, and rates are per character."""
        normalized, rates = self._normalizer.normalize(text)
        is_space = normalized == _SPACE
        word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        word_count = max(len(word_starts), 1)
        matches = [
            (end, *term_info)
            for end, term_info in self._automaton.iter(
                normalized.tobytes().decode("utf-16-le")
            )
        ]
        matches = [
            (end, flag, weight)
            for end, flag, weight in matches
            if flag != _STEM or not is_space[end + 1]
        ]
        match_ends, flags, weights = np.array(matches, float).reshape(-1, 3).T
        word_positions = np.searchsorted(word_starts, match_ends)
        flags = flags.astype(int)
        is_strong = weights >= STRONG_WEIGHT
        is_listed = (flags & _LISTED) > 0
        pronoun_positions = word_positions[(flags & _PRONOUN) > 0]
        abusive_positions = np.unique(word_positions[is_strong | is_listed])
        window_start, window_end = (
            np.searchsorted(pronoun_positions, abusive_positions + offset)
            for offset in (-NEARBY_WORDS, NEARBY_WORDS + 1)
        )
        return [
            np.count_nonzero(is_listed) / word_count,
            float(np.square(weights).sum()) / word_count,
            np.count_nonzero(flags[is_strong] & _WORD) / word_count,
            np.count_nonzero(flags[is_strong] & _STEM) / word_count,
            np.count_nonzero(weights[~is_strong]) / word_count,
            len(abusive_positions) / word_count,
            len(abusive_positions),
            float(weights.max(initial=0)),
            len(pronoun_positions) / word_count,
            np.count_nonzero(window_end > window_start)
            / max(len(abusive_positions), 1),
            *rates,
            math.log(word_count),
        ]
