"""Weak-supervision labelling functions and feature extraction for the toxicity classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradatlas.llm.texts import Words, distinct_pairs

# Common abusive terms in English, German, French and Spanish, by category.
WORD_LISTS = {
    "insults": """
        bastard clown cretin dumbass fool freak idiot idiots imbecile jerk loser losers moron morons
        scum scumbag trash depp dummkopf trottel vollidiot abruti connard crétin imbécile
        estúpido gilipollas idiota imbécil
    """,
    "contempt": """
        brainless disgusting dumb filthy pathetic repulsive stupid ugly useless vile worthless
        dämlich ekelhaft erbärmlich dégoûtant minable pitoyable asqueroso inútil patético
    """,
    "profanity": """
        asshole bitch bullshit crap fuck fucked fucking shit arschloch scheiße merde putain salope
        cabrón joder mierda puta
    """,
}

# RE2 patterns for phrases and spellings. ``courtesy`` signals non-toxic text; the rest, toxic text.
PATTERNS = {
    "name_calling": r"(?i)\byou('re| are)? (such an?|nothing but|a bunch of|people are|little)\b",
    "dismissal": r"(?i)\b(shut up|get lost|go to hell|nobody (likes|wants) you|drop dead)\b",
    "threat": r"(?i)\b((kill|hurt|destroy|beat) (you|yourself)|you (should|deserve to) die)\b",
    "hatred": r"(?i)\b(i hate (you|them|all)|makes? me sick|waste of (space|air|oxygen))\b",
    "masking": r"(?i)\b(f[*#@]+c?k|s[h*#][*#!1]t|b[*#!1]tch|a[*$#]{2}hole|1d[i1][o0]t|m0r[o0]n)",
    "shouting": r"([A-Z]{2,}[!,]* +){3}[A-Z]{2,}!",
    "courtesy": r"(?i)\b(thank you|thanks|kind regards|i appreciate|danke|merci|gracias)\b",
}

STEM_LENGTHS = (4, 5, 6, 7)
NUM_HASHED_FEATURES = 1 << 18

# Lexicon hits count as dense when they exceed this fraction of a text's words.
_DENSITY_THRESHOLD = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Lowercase words, matched exactly, and stems, matched as prefixes."""

    words: Sequence[str] = ()
    stems: Sequence[str] = ()

    def covers(self, vocabulary: pa.Array) -> np.ndarray:
        is_match = pc.is_in(vocabulary, pa.array(self.words, vocabulary.type))
        if self.stems:
            is_stem_match = pc.match_substring_regex(
                vocabulary, f"^({'|'.join(self.stems)})"
            )
            is_match = pc.or_(is_match, is_stem_match)
        return is_match.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class TextFeatures:
    """Dense features per text (``measures``), plus hashed words and text indices (``owners``)."""

    measures: np.ndarray
    hashed: np.ndarray
    owners: np.ndarray


class LabellingFunctions:
    """Labelling functions based on the built-in word lists and patterns, plus custom lexicons."""

    def __init__(self, lexicons: Mapping[str, Lexicon]):
        built_in = {name: Lexicon(words.split()) for name, words in WORD_LISTS.items()}
        self.lexicons = built_in | dict(lexicons)
        self.names = [*self.lexicons, "any_list", "repeated", "dense", *PATTERNS]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean vote matrix with a row per text and a column per entry in ``names``."""
        words = Words.of(texts).plain()
        hits = self._hits(words)
        matches = [
            pc.match_substring_regex(texts, pattern)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
            for pattern in PATTERNS.values()
        ]
        total_hits = hits[:, -1]
        return np.column_stack(
            [
                hits > 0,
                total_hits > 1,
                total_hits > _DENSITY_THRESHOLD * words.counts(),
                *matches,
            ]
        )

    def guesses(self, votes: np.ndarray) -> np.ndarray:
        """Estimate initial toxicity probabilities, before each function's accuracy is known."""
        toxic_mask = np.array([name != "courtesy" for name in self.names])
        return np.clip((votes[:, toxic_mask].sum(axis=1) - 1) / 3, 0.01, 0.99)

    def features(self, texts: pa.Array) -> TextFeatures:
        words = Words.of(texts).plain()
        hits = self._hits(words)
        lengths = words.counts()[:, None] + 1
        density = np.minimum(hits / (_DENSITY_THRESHOLD * lengths), 2)
        dense_features = np.hstack([hits > 0, hits > 1, density, np.log(lengths) / 10])
        buckets = (words.hashes() % NUM_HASHED_FEATURES).astype(np.int64)
        text_indices, feature_indices = distinct_pairs(
            words.owners, buckets[words.codes]
        )
        return TextFeatures(dense_features, feature_indices, text_indices)

    def _hits(self, words: Words) -> np.ndarray:
        """Count matching words per text and lexicon. The last column counts hits in any lexicon."""
        lexicon_masks = [
            lexicon.covers(words.vocabulary) for lexicon in self.lexicons.values()
        ]
        union_mask = np.any(lexicon_masks, axis=0)
        is_hit = union_mask[words.codes]
        words = Words(
            words.vocabulary, words.codes[is_hit], words.owners[is_hit], words.size
        )
        return np.column_stack(
            [words.counts(mask) for mask in (*lexicon_masks, union_mask)]
        )
