"""Cheap, noisy labeling functions (voters) for toxicity. Each one either votes or abstains."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickforge.llm.arrays import Ragged
from clickforge.llm.lexicon import Lexicon

# Common abusive terms by category and language, plus polite terms. A trailing * marks a stem.
WORD_LISTS = {
    "name_calling": "clown* creep cretin* fool fools idiot* imbecile* jerk loser* moron* scum*",
    "contempt": "brainless disgusting dumb filth* garbage pathetic stupid* trash vile worthless",
    "profanity": "asshole* bastard* bitch* bullshit crap fuck* shit*",
    "violence": "exterminate lynch slaughter strangle",
    "german_abuse": "abschaum arschloch depp dummkopf trottel versager vollidiot*",
    "french_abuse": "abruti* connard* crétin* imbécile* ordure salaud* salope*",
    "spanish_abuse": "cabrón escoria estúpid* gilipollas imbécil* pendej*",
    "courtesy": "appreciate bitte danke gracias merci please thank*",
}
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a total|a complete)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy) you(?:rself)?\b",
    "masked_word": r"\b[A-Za-z][*#@$%]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}",
    "agitation": r"[!?]{3}",
}
_NUM_INDUCED_LISTS = 4
_WORDS_PER_DENSE_HIT = 150


class VoterEnsemble:
    """Voters based on word lists, regexes, induced terms, and abusive term count and density."""

    def __init__(self, induced_terms: Sequence[str] = ()):
        term_sets = {name: set(words.split()) for name, words in WORD_LISTS.items()}
        term_sets |= {
            f"induced_{n}": set(induced_terms[n::_NUM_INDUCED_LISTS])
            for n in range(_NUM_INDUCED_LISTS)
        }
        self.induced = tuple(induced_terms)
        self.names = (*term_sets, *PATTERNS, "repeated_abuse", "dense_abuse")
        self.says_toxic = np.array([name != "courtesy" for name in self.names])

        # Keep only the broadest of any overlapping terms so that each word is counted once.
        full_lexicon = Lexicon(sorted(set().union(*term_sets.values())))
        self._lexicon = Lexicon(
            [
                term
                for term in full_lexicon.terms
                if len(full_lexicon.covering(term)) == 1
            ]
        )
        self._members = np.array(
            [np.isin(self._lexicon.terms, [*terms]) for terms in term_sets.values()]
        )

    def evidence(self, texts: pa.Array, words: Ragged) -> np.ndarray:
        """Return a text-by-voter matrix: match counts for word lists, 0 or 1 for other voters."""
        matches = self._lexicon.find(words)
        is_abusive = self._members[self.says_toxic[: len(self._members)]].any(axis=0)
        abuse_counts = matches.sums(is_abusive[matches.values])
        return np.column_stack(
            [
                *(
                    matches.sums(is_member[matches.values])
                    for is_member in self._members
                ),
                *(
                    np.asarray(pc.match_substring_regex(texts, pattern))
                    for pattern in PATTERNS.values()
                ),
                abuse_counts > 1,
                abuse_counts * _WORDS_PER_DENSE_HIT > words.sizes,
            ]
        )
