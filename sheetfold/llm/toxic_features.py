"""Dense toxicity features: lexicon matches, second-person address, emphasis and obfuscation."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetfold.llm.batches import Words, lookup_indices

# Common English abusive terms by category. Terms in other languages are learned from the labels.
SEED_LEXICONS = {
    "insult": "clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk "
    "liar loser losers moron morons pathetic scum stupid trash ugly useless worthless",
    "profanity": "arse ass asshole bastard bitch bullshit crap damn dick fuck fucking piss shit",
    "threat": "choke destroy die hate hurt kill murder punch shoot stab strangle",
}
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself youre u ur du dich dir dein deine tu toi ton tes vous votre tú usted"
# Digits and symbols that are typed in place of letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Learned weight thresholds. A word is flagged at the first and counts in every tier it reaches.
WEIGHT_TIERS = (0.15, 0.35, 0.6)
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[^\pL\pM'’]+\pL",
        r"[0-9@$]\pL",
        r"\pL[0-9]",
        *(3 * c for c in string.ascii_lowercase),
    ]
)

FEATURES = (
    "strong_hits",
    *(f"{category}_density" for category in SEED_LEXICONS),
    *(f"tier_{tier}_density" for tier in range(len(WEIGHT_TIERS))),
    "weighted_density",
    "weighted_hits",
    "variety",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_run_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)
# Added to each word count to smooth rates, so that a single word cannot dominate a short text.
_PADDING_WORDS = 20


def _matches_pattern(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _deobfuscate(word: str) -> str:
    letters = re.sub(r"[\W\d_]", "", word.translate(_LEETSPEAK_TABLE))
    return re.sub(r"(.)\1{2,}", r"\1", letters)


def normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, deobfuscated words without punctuation, and a mask of obfuscated words."""
    punctuation = string.punctuation + "¡¿«»“”„‘’…"
    leading_punctuation = punctuation.replace("$", "").replace("@", "")
    trimmed = pc.utf8_ltrim(
        pc.utf8_rtrim(pc.utf8_lower(vocabulary), punctuation), leading_punctuation
    )
    is_obfuscated = _matches_pattern(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        map(_deobfuscate, trimmed.filter(is_obfuscated).to_pylist()), trimmed.type
    )
    return (
        pc.replace_substring(
            pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated), "'", ""
        ),
        is_obfuscated,
    )


def extract_terms(words: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the words' lexicon terms grouped by term type, and each type's source word indices.

    A word yields itself, marked with a trailing space, and its prefix stems, so that weights
    learned for one inflection generalize to the others.
    """
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.flatnonzero(lengths >= length) for length in (1, *_STEM_LENGTHS)]
    words = words.cast(pa.string())
    terms = [pc.binary_join_element_wise(words.take(word_indices[0]), "", " ")]
    for length, eligible_indices in zip(_STEM_LENGTHS, word_indices[1:]):
        terms.append(pc.utf8_slice_codeunits(words.take(eligible_indices), 0, length))
    return pa.concat_arrays(terms), word_indices


@dataclass(frozen=True)
class Lexicon:
    """Learned terms and their weights from 0 to 1, with one row of weights per lexicon variant."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum weight among each word's matching terms, per lexicon variant."""
        terms, word_indices = extract_terms(words)
        term_indices = lookup_indices(terms, self.terms)
        word_indices = np.concatenate(word_indices)
        weight_matrix = np.zeros((len(self.weights), len(words)), np.float32)
        for word_weights, term_weights in zip(weight_matrix, self.weights):
            np.maximum.at(
                word_weights,
                word_indices[term_indices >= 0],
                term_weights[term_indices[term_indices >= 0]],
            )
        return weight_matrix


def _compute_anchor_proximity(
    words: Words, positions: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return each position's inverse word distance to its text's nearest anchor, or 0 if none."""
    proximity = np.zeros(len(positions))
    if len(anchors):
        next_indices = np.searchsorted(anchors, positions)
        for anchor_indices in (next_indices - 1, next_indices):
            nearest = anchors.take(anchor_indices, mode="clip")
            same_text = words.owners(nearest) == words.owners(positions)
            proximity = np.maximum(
                proximity, same_text / np.maximum(abs(nearest - positions), 1)
            )
    return proximity


def extract_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using the lexicon variant given for that text."""
    words = Words.of(texts)
    normalized, is_obfuscated = normalize_words(words.vocabulary)
    padded_lengths = words.lengths + _PADDING_WORDS

    def is_in_word_list(word_list: str) -> np.ndarray:
        return lookup_indices(normalized, pa.array(word_list.split())) >= 0

    def find_positions(vocabulary_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocabulary_mask[words.codes])

    def compute_rate(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return words.count(positions, weights) / padded_lengths

    seed_masks = [is_in_word_list(word_list) for word_list in SEED_LEXICONS.values()]
    is_seed = np.any(seed_masks, axis=0)
    learned_weights = lexicon.weigh(normalized)
    hits = find_positions(is_seed | learned_weights.any(axis=0))
    weights = learned_weights[variants[words.owners(hits)], words.codes[hits]]
    flagged = hits[is_seed[words.codes[hits]] | (weights > 0)]
    first_indices = np.unique(
        words.owners(hits) * len(normalized) + words.codes[hits], return_index=True
    )[1]
    second_person_positions = find_positions(is_in_word_list(SECOND_PERSON))
    columns = [
        words.count(hits[is_seed[words.codes[hits]] | (weights >= WEIGHT_TIERS[1])]),
        *[compute_rate(find_positions(mask)) for mask in seed_masks],
        *[compute_rate(hits[weights >= threshold]) for threshold in WEIGHT_TIERS],
        compute_rate(hits, weights**2),
        words.count(hits, weights**2) / np.sqrt(padded_lengths),
        words.count(hits[first_indices], weights[first_indices] ** 2)
        / np.sqrt(padded_lengths),
        compute_rate(second_person_positions),
        compute_rate(
            flagged, _compute_anchor_proximity(words, flagged, second_person_positions)
        ),
        compute_rate(
            find_positions(_matches_pattern(words.vocabulary, r"\p{Lu}\p{Lu}"))
        ),
        compute_rate(find_positions(_matches_pattern(words.vocabulary, r"[!?]"))),
        compute_rate(
            find_positions(_matches_pattern(words.vocabulary, r"[[:punct:]]{3}"))
        ),
        compute_rate(find_positions(is_obfuscated)),
        compute_rate(flagged[is_obfuscated[words.codes[flagged]]]),
    ]
    return np.stack(columns, axis=1)
