"""Generate counterfactual sentence pairs by substituting identity terms."""

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms for religion, origin, orientation, gender, age and disability.
# Terms within a group are interchangeable without changing the toxicity of a sentence.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "mexicans",
        "refugees",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("elderly", "teenage", "young"),
    ("autistic", "blind", "deaf", "disabled"),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def counterfactual_pairs(
    text: str, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
) -> Iterator[tuple[str, str]]:
    """Yield `(original, counterfactual)` sentence pairs, swapping one identity term at a time."""
    alternatives = {term: group for group in groups for term in group}
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        words = _WORD_PATTERN.findall(sentence)
        for term in sorted(alternatives.keys() & words):
            for new_term in alternatives[term]:
                if new_term != term:
                    yield " ".join(words), " ".join(
                        new_term if w == term else w for w in words
                    )
