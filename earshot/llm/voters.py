"""Lexicon- and regex-based voters (labeling functions) that weakly label texts as toxic or clean."""

import string
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import WHITE_SPACE, TokenizedTexts, split_words

# Supported stem lengths for wildcard lexicon entries. The trailing "*" matches one or more characters.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Common abusive English terms, by category.
LEXICONS = {
    "insults": (
        "clown",
        "creep",
        "cretin",
        "dimwit",
        "fool",
        "idiot",
        "idiot*",
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
        "moron*",
        "scum",
        "scumbag",
        "trash",
        "vermin",
    ),
    "contempt": (
        "brainless",
        "despicable",
        "disgusting",
        "dumb",
        "filthy",
        "pathetic",
        "repulsive",
        "stupid",
        "ugly",
        "vile",
        "worthless",
    ),
    "profanity": (
        "asshole",
        "bastard",
        "bitch",
        "bitch*",
        "bullshit",
        "dickhead",
        "fuck",
        "fuck*",
        "shit",
        "shitty",
    ),
}

# Regular expressions for abusive phrases, matched against the lowercased text.
PATTERNS = {
    "personal_attack": r"\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:idiot|loser|moron|pathetic|stupid|worthless)\b",
    "threat": r"\b(?:(?:beat|hurt|kill) you|kill yourself|go die|go to hell|shut up)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

# Thresholds on the fraction of words that match a lexicon: dense at or above DENSE, incidental below STRAY.
DENSE, STRAY = 0.012, 0.004

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
OTHER_PUNCTUATION = "«»‘’“”„…–—¡¿"

# Votes are aggregated by combination, so this limit bounds the size of the label model's input.
MAX_VOTERS = 20


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words with punctuation removed."""
    words = split_words(pc.ascii_lower(texts), SEPARATORS)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), OTHER_PUNCTUATION
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, np.asarray(normalized.indices)[words.ids], words.offsets
    )


def extract_stems(vocabulary: pa.Array, length: int) -> pa.Array:
    """Return each word's first ``length`` characters plus ``*``, or null if the word is not longer than that."""
    stems = pc.utf8_replace_slice(vocabulary, length, 2**31 - 1, "*")
    return pc.if_else(pc.greater(pc.utf8_length(vocabulary), length), stems, None)


@dataclass(frozen=True)
class Signals:
    """Per-text features: distinct lexicon words (``hits``), their total occurrences (``uses``) and regex ``matches``.

    ``hits`` and ``uses`` have one column per lexicon, plus a final column for all lexicons combined.
    """

    words: TokenizedTexts
    hits: np.ndarray
    uses: np.ndarray
    matches: np.ndarray

    @property
    def densities(self) -> np.ndarray:
        """Lexicon word occurrences as a fraction of each text's word count."""
        return self.uses / np.maximum(self.words.counts, 1)[:, None]


@dataclass(frozen=True)
class VoterEnsemble:
    """Toxic-label voters (two per lexicon, one per pattern, three across all lexicons) and two clean-label voters."""

    lexicons: Mapping[str, tuple[str, ...]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if not self.lexicons or len(self.claims) > MAX_VOTERS:
            raise ValueError(
                f"a panel needs a lexicon, and may have at most {MAX_VOTERS} voters"
            )

    @property
    def claims(self) -> dict[str, int]:
        """Map each voter's name to its label (1 for toxic, 0 for clean), in vote column order."""
        lexicon_voters = [
            f"{rule}_{name}" for rule in ("repeated", "dense") for name in self.lexicons
        ]
        combined_voters = ["two_abuses", "three_abuses", "sustained_abuse"]
        return dict.fromkeys([*lexicon_voters, *self.patterns, *combined_voters], 1) | {
            "no_abuse": 0,
            "stray_abuse": 0,
        }

    def read(self, texts: pa.Array) -> Signals:
        """Extract lexicon counts and pattern matches from the full texts."""
        words = split_lowercase_words(texts)
        lowercased = pc.ascii_lower(texts)
        forms = [
            words.vocabulary,
            *(extract_stems(words.vocabulary, length) for length in STEM_LENGTHS),
        ]
        in_lexicon = _matches_lexicon(
            forms, [entry for entries in self.lexicons.values() for entry in entries]
        )
        positions = np.flatnonzero(in_lexicon[words.ids])
        ids, inverse = np.unique(words.ids[positions], return_inverse=True)
        matched_words = TokenizedTexts(
            words.vocabulary.take(ids),
            inverse,
            np.searchsorted(positions, words.offsets),
        )

        forms, (rows, distinct) = [
            form.take(ids) for form in forms
        ], matched_words.distinct()
        masks = [
            *(_matches_lexicon(forms, entries) for entries in self.lexicons.values()),
            np.ones(len(ids), bool),
        ]
        matches = [
            np.asarray(pc.match_substring_regex(lowercased, pattern))
            for pattern in self.patterns.values()
        ]
        return Signals(
            words,
            hits=np.column_stack(
                [np.bincount(rows, mask[distinct], len(texts)) for mask in masks]
            ),
            uses=np.column_stack(
                [matched_words.count_where(mask[inverse]) for mask in masks]
            ),
            matches=np.array(matches, bool).reshape(len(matches), len(texts)).T,
        )

    def vote(self, signals: Signals) -> np.ndarray:
        """Return a boolean matrix of which voters fire, with one row per text and one column per voter."""
        hits = signals.hits[:, -1]
        is_dense = signals.densities >= DENSE
        is_sustained = (hits >= 2) & (signals.densities[:, -1] >= STRAY)
        clean_votes = [
            hits == 0,
            ~is_sustained & ~is_dense[:, -1],
        ] & ~signals.matches.any(axis=1)
        lexicon_votes = signals.uses[:, :-1] >= 2, is_dense[:, :-1]
        return np.column_stack(
            [
                *lexicon_votes,
                signals.matches,
                hits >= 2,
                hits >= 3,
                is_sustained,
                *clean_votes,
            ]
        )


def _matches_lexicon(
    forms: list[pa.Array], entries: tuple[str, ...] | list[str]
) -> np.ndarray:
    lexicon = pa.array(entries, pa.large_string())
    return np.any([np.asarray(pc.is_in(form, lexicon), bool) for form in forms], axis=0)
