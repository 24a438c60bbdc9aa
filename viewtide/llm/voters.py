"""Lexicon and regex voters (labelling functions) for toxicity, and the term index used to evaluate them."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtide.llm.batches import split_words

STEM_LENGTHS = (4, 5)
# A term is frequent in a text if it occurs at least twice, and at a rate of at least once per this many words.
FREQUENT_TERM_INTERVAL = 400
_STRIP_CHARS = punctuation + "¡¿«»“”„‘’…"


@dataclass(frozen=True)
class Voter:
    """A rule that fires when a text contains at least ``min_terms`` of ``terms`` or matches the RE2 ``pattern``.

    A term is a lowercase word stripped of surrounding punctuation, or a stem: its first four or five characters
    followed by ``*``. A term with a ``+`` suffix only matches texts in which it is frequent. ``strong`` voters
    initialise the label model, which then learns each voter's accuracy.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    min_terms: int = 1
    strong: bool = True


# Common abusive words, plus a few polite ones, in English, German, French and Spanish.
_STUPIDITY = "cretin dimwit dumb dumbass fool halfwit idiot* imbecile moron* nitwit stupid".split()
_CONTEMPT = (
    "clown coward creep freak jerk loser losers pathetic useless worthless".split()
)
_DISGUST = "disgusting filth garbage parasite repulsive scum scumbag subhuman trash vermin vile".split()
_PROFANITY = (
    "asshole bastard bitch* bullshit dickhead fuck fuck* shit shitty wanker".split()
)
_GERMAN = (
    "abschaum arschloch dummkopf mistkerl scheiße trottel vollidiot wichser".split()
)
_ROMANCE = "abruti cabrón connard crétin estúpido gilipollas imbécil imbécile merde mierda ordure salaud".split()
_COURTESY = (
    "appreciate bitte danke gracias kindly merci please regards thank* welcome".split()
)

VOTERS = (
    Voter("stupidity", _STUPIDITY),
    Voter("contempt", _CONTEMPT),
    Voter("disgust", _DISGUST),
    Voter("profanity", _PROFANITY),
    Voter("german_insults", _GERMAN),
    Voter("romance_insults", _ROMANCE),
    Voter(
        "several_insults",
        _STUPIDITY + _CONTEMPT + _DISGUST + _PROFANITY + _GERMAN + _ROMANCE,
        min_terms=2,
    ),
    Voter("courtesy", _COURTESY, strong=False),
    Voter(
        "threat",
        pattern=r"(?i)\b(kill yourself|(kill|hurt|beat) you|hope you die|deserves? to die)\b",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)\b(shut up|go to hell|get lost|nobody likes you|screw you)\b",
    ),
    Voter(
        "masked_word",
        pattern=r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[1!]d[i1]ot|id[i1]0t)",
    ),
    Voter(
        "accusation",
        pattern=r"(?i)\byou(['’]re| are) (such|so|an?|nothing)\b",
        strong=False,
    ),
    Voter("shouting", pattern=r"([A-Z]{3,}!* ){3}[A-Z]{3,}!", strong=False),
)


class TermIndex:
    """An index of the terms in a batch of texts. Each distinct word is normalised only once."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._owners, self._codes, vocabulary = split_words(texts)
        words = pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), _STRIP_CHARS)
        lengths = pc.utf8_length(words)
        self._forms = [pc.if_else(pc.greater(lengths, 0), words, None)]
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            self._forms.append(
                pc.if_else(pc.greater_equal(lengths, length), stems, None)
            )

    def all(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return ``text_ids, term_ids, vocabulary``: all distinct (text, term) index pairs and their vocabulary."""
        base_terms = pa.concat_arrays(self._forms).drop_null().unique()
        text_ids, term_ids, frequent = self._occurrences(base_terms)
        frequent_ids, inverse = np.unique(term_ids[frequent], return_inverse=True)
        vocabulary = pa.concat_arrays(
            [
                base_terms,
                pc.binary_join_element_wise(base_terms.take(frequent_ids), "+", ""),
            ]
        )
        return (
            np.append(text_ids, text_ids[frequent]),
            np.append(term_ids, len(base_terms) + inverse),
            vocabulary,
        )

    def among(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return ``text_ids, term_ids``: the distinct (text, term) index pairs for the terms in ``vocabulary``."""
        term_to_id = {term: i for i, term in enumerate(vocabulary)}
        base_terms = sorted({term.rstrip("+") for term in vocabulary})
        text_ids, term_ids, frequent = self._occurrences(
            pa.array(base_terms, pa.string())
        )
        base_ids, frequent_ids = (
            np.array([term_to_id.get(term + suffix, -1) for term in base_terms], int)
            for suffix in ("", "+")
        )
        text_ids = np.append(text_ids, text_ids[frequent])
        term_ids = np.append(base_ids[term_ids], frequent_ids[term_ids[frequent]])
        return text_ids[term_ids >= 0], term_ids[term_ids >= 0]

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a boolean (text, voter) matrix indicating which voters fire on each text."""
        vocabulary = sorted({term for voter in voters for term in voter.terms})
        text_ids, term_ids = self.among(vocabulary)
        votes = np.zeros((len(self._texts), len(voters)), bool)
        for fired, voter in zip(votes.T, voters):
            in_lexicon = np.fromiter(
                map(set(voter.terms).__contains__, vocabulary), bool
            )
            fired |= (
                np.bincount(text_ids[in_lexicon[term_ids]], minlength=len(fired))
                >= voter.min_terms
            )
            if voter.pattern:
                fired |= pc.match_substring_regex(self._texts, voter.pattern).to_numpy(
                    zero_copy_only=False
                )
        return votes

    def _occurrences(
        self, base_terms: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``text_ids, term_ids, frequent`` for each distinct (text, term) match against ``base_terms``."""
        pairs = []
        for form in self._forms:
            term_ids = (
                pc.index_in(form, base_terms).fill_null(-1).to_numpy()[self._codes]
            )
            hits = np.flatnonzero(term_ids >= 0)
            pairs.append(self._owners[hits] << 32 | term_ids[hits])
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        frequent = (counts > 1) & (
            counts * FREQUENT_TERM_INTERVAL >= np.bincount(self._owners)[pairs >> 32]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, frequent
