"""Cheap, noisy labelling functions that either flag a text as toxic or abstain."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.toxicity.terms import Bags

# Common English abusive terms by category. A trailing `*` matches any suffix.
LEXICONS = {
    "stupidity": "idiot* moron* stupid* imbecil* dumb dumbass cretin* dimwit* brainless".split(),
    "name_calling": "loser losers clown clowns jerk jerks creep freak coward* scumbag*".split(),
    "contempt": "pathetic worthless useless disgusting despicable repulsive".split(),
    "dehumanizing": "scum trash garbage filth vermin subhuman* parasites".split(),
    "profanity": "fuck* shit shitty bullshit asshole* bitch* bastard* dickhead*".split(),
}
# RE2 patterns for abusive phrases.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a waste of|a piece of)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill|hurt|strangle|beat up) (?:you|yourself)\b",
    "shouting": r"[A-Z]{3} [A-Z]{3,}!!",
}
MINED_LEXICONS = 4
DENSE_WORDS_PER_HIT = 100
# The label model reads one count per combination of votes, so this bounds its input.
MAX_VOTERS = 18


class Voters:
    """One voter per lexicon and pattern, plus two for overall lexicon hit count and density."""

    def __init__(
        self,
        mined: Sequence[str] = (),
        lexicons: Mapping[str, Sequence[str]] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ):
        mined_lexicons = {
            f"mined_{n}": mined[n::MINED_LEXICONS] for n in range(MINED_LEXICONS)
        }
        lexicons = {
            name: terms
            for name, terms in {**lexicons, **mined_lexicons}.items()
            if terms
        }
        self.names = [*lexicons, *patterns, "repeated_hits", "dense_hits"]
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"There can be {MAX_VOTERS} voters at most; merge some lexicons"
            )
        self.terms = sorted({term for terms in lexicons.values() for term in terms})
        self._patterns = list(patterns.values())
        self._lexicons = [
            np.array(
                [any(_implies(term, entry) for entry in terms) for term in self.terms]
            )
            for terms in lexicons.values()
        ]

    def votes(self, text: Column) -> Column:
        """Return a bitmask whose n-th bit is set if the n-th voter flags the text as toxic."""

        @arrow_udf("bigint")
        def vote(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
            return pa.array(
                np.concatenate([self._vote(batch["text"]) for batch in batches])
            )

        return vote(text)

    def _vote(self, texts: pa.Array) -> np.ndarray:
        bags = Bags.of(texts)
        rows, term_ids = bags.hits(self.terms)
        hit_counts = np.bincount(rows, minlength=len(texts))
        votes = [
            np.bincount(rows[mask[term_ids]], minlength=len(texts)) > 0
            for mask in self._lexicons
        ]
        for pattern in self._patterns:
            votes.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        votes += [hit_counts > 1, hit_counts * DENSE_WORDS_PER_HIT > bags.sizes()]
        return (1 << np.arange(len(votes))) @ np.array(votes)


def _implies(term: str, other: str) -> bool:
    """Return whether every word that matches `term` also matches `other`."""
    return term == other or (other.endswith("*") and term.startswith(other[:-1]))
