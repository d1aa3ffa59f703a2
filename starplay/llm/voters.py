"""Cheap, noisy labelling functions (voters) that flag toxic text using lexicons and regexes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starplay.llm.arrays import TokenizedTexts, find
from starplay.llm.term_model import TermModel

# Maps (texts, tokenized texts, normalized words) to one boolean vote per text.
Voter = Callable[[pa.Array, TokenizedTexts, pa.Array], np.ndarray]


def _contains_any(words: TokenizedTexts, is_match: np.ndarray) -> np.ndarray:
    return (
        np.diff(np.searchsorted(np.flatnonzero(is_match[words.places]), words.offsets))
        > 0
    )


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Lexicon:
    """Flags texts that contain any word in ``entries``, with or without a plural "s"."""

    entries: str

    def __call__(
        self, texts: pa.Array, words: TokenizedTexts, normalized: pa.Array
    ) -> np.ndarray:
        word_forms = [
            entry + suffix for entry in self.entries.split() for suffix in ("", "s")
        ]
        return _contains_any(
            words, find(normalized, pa.array(word_forms, normalized.type)) >= 0
        )


@dataclass(frozen=True)
class WordPattern:
    """Flags texts where the regex matches within a single word."""

    pattern: str

    def __call__(
        self, texts: pa.Array, words: TokenizedTexts, normalized: pa.Array
    ) -> np.ndarray:
        return _contains_any(words, _matches_regex(words.distinct, self.pattern))


@dataclass(frozen=True)
class Phrase:
    """Flags texts where the regex matches at word boundaries, ignoring case."""

    pattern: str

    def __call__(
        self, texts: pa.Array, words: TokenizedTexts, normalized: pa.Array
    ) -> np.ndarray:
        return _matches_regex(texts, rf"(?i)\b(?:{self.pattern})\b")


@dataclass(frozen=True)
class WeightedLexicon:
    """Flags texts whose length-adjusted score from learned term weights is at least 0.5."""

    terms: TermModel

    def __call__(
        self, texts: pa.Array, words: TokenizedTexts, normalized: pa.Array
    ) -> np.ndarray:
        return self.terms.score(words, normalized) >= 0.5


# Common English abuse, plus stylistic signals associated with abuse in any language.
VOTERS: dict[str, Voter] = {
    "insults": Lexicon("clown cretin fool idiot imbecile jerk loser moron"),
    "contempt": Lexicon(
        "brainless disgusting dumb pathetic stupid ugly useless worthless"
    ),
    "dehumanising": Lexicon("filth garbage parasite scum subhuman trash vermin"),
    "profanity": Lexicon("asshole bastard bitch crap fuck fucking shit"),
    "name_calling": Phrase(r"you(?:'re| are) (?:such an?|just an?|nothing but)"),
    "dismissal": Phrase("get lost|go to hell|nobody likes you|shut up"),
    "threat": Phrase(
        r"kill yourself|hope you die|i(?:'ll| will) (?:find|hurt|kill) you"
    ),
    "masked_words": WordPattern(r"^\pL{1,2}[*#]+\pL"),
    "shouting": Phrase("(?-i:[A-Z]{3,} [A-Z]{3,})"),
    "exclaiming": WordPattern(r"[!?]{3}"),
}
