"""Cheap, noisy labelling functions (voters) for toxicity: lexicons and regexes. Each flags a text or abstains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsmith.llm.filters.terms import TermEvidence, find_terms


@dataclass(frozen=True)
class Lexicon:
    """Flags texts that contain at least ``least_hits`` of the given words and stems."""

    name: str
    terms: Sequence[str]
    least_hits: int = 1


@dataclass(frozen=True)
class Pattern:
    """Flags texts that contain a case-insensitive match of the given RE2 expression."""

    name: str
    expression: str


Voter = Lexicon | Pattern

# Common abusive language, as a baseline for any corpus. Corpus-specific terms are mined from the labels.
DEFAULT_VOTERS = (
    Lexicon(
        "insults",
        "idiot* moron* imbecile cretin fool jerk loser losers clown dumbass".split(),
    ),
    Lexicon(
        "contempt",
        "stupid dumb pathetic worthless useless disgusting ugly brainless".split(),
    ),
    Lexicon(
        "dehumanising", "scum* trash garbage vermin filth parasite subhuman".split()
    ),
    Lexicon(
        "profanity",
        "fuck* shit shitty bitch* asshole bastard arschloch scheiße merde connard mierda".split(),
    ),
    Pattern(
        "name-calling",
        r"\byou(?:'re| are)? (?:such |just )?(?:an? )?(?:idiot|moron|loser|fool|stupid|pathetic)",
    ),
    Pattern(
        "hostility",
        r"\b(?:shut up|get lost|go to hell|drop dead|(?:kill|hurt) you(?:rself)?)\b",
    ),
    Pattern(
        "masked profanity",
        r"\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[1!][o0]t)",
    ),
)

# Cues with at least this much support are split round-robin across several lexicons, whose agreement indicates their
# reliability. Rarer cues, many of which are spurious, go into a separate lexicon.
_WELL_ATTESTED, _STRONG_LEXICONS = 4, 3
# A toxic example is covered once it contains this many selected cues.
_CUES_PER_EXAMPLE = 2


def mine_voters(evidence: TermEvidence) -> list[Lexicon]:
    """Build lexicons from the words and stems that are predictive of the toxic examples, in any language."""
    voters = []
    for kind, is_stem in (("words", False), ("stems", True)):
        cues = _select_covering_cues(evidence, is_stem)
        frequent = [cue for cue, support in cues.items() if support >= _WELL_ATTESTED]
        voters += [
            Lexicon(f"mined {kind} {i}", frequent[i::_STRONG_LEXICONS])
            for i in range(_STRONG_LEXICONS)
        ]
        voters.append(
            Lexicon(
                f"rare mined {kind}",
                [cue for cue in cues if cues[cue] < _WELL_ATTESTED],
            )
        )
        voters.append(Lexicon(f"several mined {kind}", list(cues), least_hits=2))
    return [voter for voter in voters if voter.terms]


def _select_covering_cues(evidence: TermEvidence, is_stem: bool) -> dict[str, float]:
    """Greedily select terms, in rank order, that add coverage of the toxic examples.

    Once a heavily duplicated text is covered, its other words add nothing. Returns each selected term (cue) with its
    support, the number of toxic examples that contain it.
    """
    cues = {}
    cues_needed = _CUES_PER_EXAMPLE * (evidence.targets > 0.5)
    for term, postings in zip(evidence.terms, evidence.holders, strict=True):
        if (
            term.endswith("*") == is_stem
            and evidence.copies[postings] @ (cues_needed[postings] > 0) > 1
        ):
            cues[term] = evidence.targets[postings].sum()
            cues_needed[postings] -= 1
    return cues


def cast_votes(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    """Return a bitmask for each text, where bit ``i`` is set if voter ``i`` flags it."""
    terms = sorted(
        {term for voter in voters if isinstance(voter, Lexicon) for term in voter.terms}
    )
    text_idx, term_idx = find_terms(texts, terms)
    votes = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        if isinstance(voter, Lexicon):
            flagged = (
                np.bincount(
                    text_idx[np.isin(terms, voter.terms)[term_idx]],
                    minlength=len(texts),
                )
                >= voter.least_hits
            )
        else:
            flagged = np.array(
                pc.match_substring_regex(texts, voter.expression, ignore_case=True)
            )
        votes |= flagged.astype(np.int64) << bit
    return votes
