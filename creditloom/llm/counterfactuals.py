"""Counterfactual sentence pairs generated by substituting identity terms."""

from collections.abc import Iterator, Sequence

import regex
import xxhash

# Identity terms by category. Terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "european",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "russian", "nigerian", "german"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)

_NEUTRAL_TERM = "person"
_SENTENCE_PATTERN = regex.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Substitutes identity terms using case-insensitive, whole-word matching."""

    def __init__(self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term.casefold(): [other for other in group if other != term]
            or [_NEUTRAL_TERM]
            for group in term_groups
            for term in group
        }
        self._word = regex.compile(r"[\p{L}\p{M}]+")

    @property
    def terms(self) -> list[str]:
        return list(self._others)

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield two (original, counterfactual) pairs for each distinct sentence with an identity term.

        The first substitutes another group's term, so that groups are scored equally. The second substitutes
        a neutral term, so that a text is not penalised for mentioning any group.
        """
        for sentence in dict.fromkeys(_SENTENCE_PATTERN.findall(text)):
            if (neutral := self._swapped(sentence, None)) != sentence:
                yield sentence, self._swapped(
                    sentence, xxhash.xxh32_intdigest(sentence.encode())
                )
                yield sentence, neutral

    def _swapped(self, sentence: str, seed: int | None) -> str:
        def replace_term(match: regex.Match) -> str:
            if not (alternatives := self._others.get(match[0].casefold())):
                return match[0]
            return (
                _NEUTRAL_TERM
                if seed is None
                else alternatives[seed % len(alternatives)]
            )

        return self._word.sub(replace_term, sentence)
