"""Synthetic training data for the default PII tagger. All names, secrets and numbers are randomly generated."""

import random
import re
import string

from tickloom.llm.pii_graph import WORD_CLASSES
from tickloom.llm.pii_patterns import Span

# Templates per entity kind: introductions include a context cue, and mentions do not.
_INTRODUCTION_TEMPLATES = {
    "name": (
        "We met {Title}. {full} {words}.",
        "{Title} {full} {words}.",
        "{Title}. {last} {words}. {Word} {words}.",
        "{Greeting} {full}, {words}.",
        "{Greeting},\n{full}\n",
        "My {naming} is {full}.",
        "{Naming}: {full}\n",
        '"{Word} {words}," {speech} {full}.',
        "{Word} {words}, {full} {speech}.",
    ),
    "secret": (
        '{Word} {words} {secret} = "{code}" {words}.',
        "{Secret}: {code}\n",
        "The {secret} is {code}.",
        "{WORD}_{SECRET}={code}\n",
        "{Word} {words} {secret} {code} {words}.",
        "{Word} {words} {secret}={code} {Word} {words}.",
        "{Word} {words} {key} {words}. {Secret}: {code}\n",
    ),
    "number": (
        "{Number}: {digits}\n",
        "My {number} number is {digits}.",
        "{Word} {words} {number} {digits} {words}.",
        "{Number} no. {digits}, {words}.",
    ),
}
_MENTION_TEMPLATES = {
    "name": (
        "{last} {words}.",
        "{Word} {words} {last} {words}.",
        "{Word} {words} {last}'s {words}.",
        "{Word} {words} {last}.",
        "{Word} {words} {LAST} {words}.",
        "{Word} {words} @{handle} {words}.",
    ),
    "secret": ("{Word} {words} {code} {words}.", "{Word} {words} ({code})."),
    "number": ("{Word} {words} {digits} {words}.", "{Word} {words}: {digits}."),
}
# Hard negatives: sentences with capitals, digits and cue words, but no PII.
_NON_PII_TEMPLATES = (
    "{Word} {words}. {Word}. {Word} {words}.",
    "{Function} {words}, {words}.\n",
    "{Word} {words} {Word} {Word} {Word}, version {small}.{small}.",
    "{Word} {words} {WORD} {WORD}-{WORD} {words} {Word}.",
    "{Word} {words} {year} {words} {serial} {words} {model} {words}.",
    "{Word} {words}: {year}-{small}-{small}, {words} {checksum} {words}.",
    "{Word} {words} {secret} {words} {number} {words} {naming} {words}.",
    "{Word} {words} {secret}. {Word} {words} {speech}. {Word} {words} {naming}. {Word} {words}.",
    "{Function} {speech} {words}. {Greeting} {Function} {words}.",
    "{Secret} {Word} {words} {number} {small} {words} {secret} {small} {words}.",
    "{Word} {words} {number} {Word} {words} {secret} is {words}.",
    "{Word}: {Word} {words} {Initial}. {Word} {words}.",
    "{Words} {Words} {Word} {Word} {Word} {Words} {Words}\n",
    "{WORDS} {WORDS} {Initial} {Initial} {Initial} {Initial} {Initial} {Initial} {Filler} {Filler} {Filler}.",
    "{Word} {words} {small} {small} {year} {small} {year} {small} {small} {serial} {small} {words}.",
    "{Secret} {Topic} {words} {topic} {words}. {Topic} {words} {topic} {words} {topic}.",
)
_SLOT_KINDS = {
    **dict.fromkeys(["full", "last", "LAST", "handle"], "name"),
    **dict.fromkeys(["code", "key"], "secret"),
    "digits": "number",
}
_NUMBER_FORMATS = (
    "###-###-####",
    "(###) ###-####",
    "##########",
    "#### ### ###",
    "###-##-####",
    "########",
    "AB#######",
)


class _TemplateFiller:
    """Fills the template slots of one example, reusing the same value for every mention of an entity."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._topic = self._word()
        first = self._word().title()
        last = self._word().title()
        self._entities = {
            "full": rng.choice(
                [
                    last,
                    f"{first} {last}",
                    f"{first} {last}",
                    f"{first} {last[0]}. {last}",
                ]
            ),
            "last": last,
            "LAST": last.upper(),
            "handle": last.lower(),
            "code": rng.choice(
                [
                    self._hex(),
                    self._word() + self._digits("##"),
                    f"{self._hex()}-{self._hex()}",
                ]
            ),
            "digits": self._digits(rng.choice(_NUMBER_FORMATS)),
        }

    def _word(self) -> str:
        return "".join(
            self._chance.choices(string.ascii_lowercase, k=self._chance.randint(3, 13))
        )

    def _digits(self, template: str) -> str:
        return re.sub("#", lambda _: self._chance.choice(string.digits), template)

    def _hex(self) -> str:
        return self._chance.randbytes(self._chance.choice([6, 8, 16, 20])).hex()

    def _key(self) -> str:
        """Generate a long API-key-like string with capitals and digits, which counts as a secret without a cue."""
        letters = self._chance.choice([string.ascii_uppercase, string.ascii_letters])
        return "K7" + "".join(
            self._chance.choices(
                letters + string.digits, k=self._chance.randint(18, 40)
            )
        )

    def _formula(self) -> str:
        """Generate a random sequence of words, numbers and punctuation resembling code or tabular data."""
        slots = [
            "word",
            "Word",
            "WORD",
            "Initial",
            "small",
            "small",
            "year",
            "model",
            "MODEL",
            "unit",
        ]
        separators = [
            *" _-./(=",
            ", ",
            ". ",
            ") ",
            " (",
            ": ",
            " = ",
            " | ",
            "  ",
            ' "',
        ]
        return "".join(
            self.fill(self._chance.choice(slots)) + self._chance.choice(separators)
            for _ in range(15)
        )

    def fill(self, slot: str) -> str:
        if slot in self._entities:
            return self._entities[slot]
        rng, slot_key = self._chance, slot.lower()
        generators = {
            "word": self._word,
            "words": lambda: " ".join(
                self.fill(rng.choice(["word", "word", "function", "filler"]))
                for _ in "123"
            ),
            "initial": lambda: self._word()[0],
            "small": lambda: str(rng.randint(0, 31)),
            "year": lambda: self._digits("20##"),
            "serial": lambda: self._digits("#" * rng.randint(3, 24)),
            "model": lambda: self._word() + self._digits("#"),
            "unit": lambda: self.fill("small")
            + self.fill(rng.choice(["initial", "Initial"])),
            "checksum": self._hex,
            "key": self._key,
            "formula": self._formula,
            "topic": lambda: self._topic,
        }
        value = (
            rng.choice(WORD_CLASSES[slot_key].split())
            if slot_key in WORD_CLASSES
            else generators[slot_key]()
        )
        return (
            value.upper()
            if slot.isupper()
            else value.title() if slot.istitle() else value
        )


def generate_annotated_examples(
    num_examples: int = 400, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate (text, spans) pairs. Each text introduces its entities once with a cue and may repeat them without."""
    rng, examples = random.Random(seed), []
    for _ in range(num_examples):
        templates = [*rng.sample(_NON_PII_TEMPLATES, 3), "{Word} {formula}{words}."]
        for kind in rng.sample(sorted(_INTRODUCTION_TEMPLATES), rng.randint(1, 2)):
            templates += [
                rng.choice(_INTRODUCTION_TEMPLATES[kind]),
                *rng.choices(_MENTION_TEMPLATES[kind], k=rng.randint(0, 2)),
            ]
        rng.shuffle(templates)
        filler, text, spans = _TemplateFiller(rng), "", []
        for literal, slot, _, _ in string.Formatter().parse(" ".join(templates)):
            start = len(text) + len(literal)
            text += literal + (filler.fill(slot) if slot else "")
            if slot in _SLOT_KINDS:
                spans.append(Span(_SLOT_KINDS[slot], start, len(text)))
        examples.append((text, spans))
    return examples
