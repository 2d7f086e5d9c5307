"""Generate labelled training examples for the PII tagger from an unlabelled corpus.

Corpus lines provide the background text. Synthetic PII is inserted into them, once after a context
cue and then again without one, which trains the skip edges. Hard negatives (similar values with no
cue) are inserted just as often and left unlabelled.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, length, lit, split, xxhash64

from quaywork.llm.pii_patterns import Span, passes_luhn, find_pattern_spans

Example = tuple[str, list[Span]]

# Context cues that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "name": (
        *(
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Dear",
            "my name is",
            "Name:",
            "Regards,",
        ),
        *("Herr", "Frau", "ich heiße", "Monsieur", "Madame", "je m'appelle"),
        *("Señor", "Señora", "me llamo"),
    ),
    "phone": (
        "call",
        "phone:",
        "tel.",
        "mobile",
        "fax",
        "Telefon:",
        "téléphone",
        "teléfono",
    ),
    "handle": (
        "username:",
        "user",
        "login:",
        "Benutzername:",
        "identifiant",
        "usuario:",
    ),
    "id_number": (
        "SSN:",
        "passport",
        "passport number",
        "tax ID",
        "Ausweis",
        "passeport",
        "DNI",
    ),
    "credential": (
        *(
            "password:",
            "password =",
            "token:",
            "token =",
            "api_key =",
            "secret =",
            "Bearer",
        ),
        *("Passwort:", "contraseña:"),
    ),
}
DOMAINS = ("com", "org", "net")
CUE_PHRASES = (*(cue for cues in CUES.values() for cue in cues), "at", "dot", *DOMAINS)
# Parts of cues that do not indicate PII on their own.
CUE_FRAGMENTS = ("at", "is", "ich", "je", "me", "number", "=")

# In these templates, `9` is any digit and `A` is any uppercase letter.
NUMBER_FORMATS = {
    "phone": ("999-9999", "9999999999", "999.999.9999", "0999/9999999", "099999999"),
    "id_number": ("999999999", "A99999999", "99999999A", "99-9999999"),
}
UNAMBIGUOUS_FORMATS = (
    ("phone", "(999) 999-9999"),
    ("phone", "999-999-9999"),
    ("id_number", "999-99-9999"),
)
PATTERN_FORMATS = (
    "+9 (999) 999-9999",
    "+99 99 9999 9999",
    "+99999999999",
    "199.99.9.199",
)
NON_PII_FORMATS = (
    *(
        "9",
        "99",
        "999",
        "9999",
        "9.9",
        "9,999",
        "99.99",
        "9999-99-99",
        "99:99",
        "9.9.9",
    ),
    *(
        "9.99.9999.9",
        "599.99.9.199",
        "+9 (999) 99-99",
        "+99 999",
        "9999-9999",
        "AA9A99AA99A9",
    ),
)

# A phrase is a list of (text, kind) pairs, where kind is None for unlabelled text.
_Phrase = list[tuple[str, str | None]]


def bootstrap_examples(
    docs: DataFrame, *, max_rows: int = 2_000, seed: int = 0
) -> list[Example]:
    """Generate `max_rows` examples from short lines of documents sampled by id hash.

    Falls back to synthetic text if the sampled documents have no suitable lines.
    """
    sampled_ids = (
        docs.select("doc_id").orderBy(xxhash64(lit(seed), "doc_id")).limit(max_rows)
    )
    lines = (
        docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select(explode(split("text", "\n")).alias("line"))
        .filter(length("line").between(20, 250))
        .distinct()
        .orderBy(xxhash64(lit(seed), "line"))
        .limit(max_rows)
    )
    generator = _ExampleGenerator(seed)
    backgrounds = [row.line for row in lines.collect()] or [
        generator.prose() for _ in range(100)
    ]
    return [
        generator.example(backgrounds[i % len(backgrounds)]) for i in range(max_rows)
    ]


class _ExampleGenerator:
    """Generates synthetic PII and hard negatives."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def prose(self) -> str:
        """Generate a sentence of synthetic words."""
        return " ".join(self._word() for _ in range(25)).capitalize() + "."

    def example(self, background: str) -> Example:
        """Build an example by inserting PII and hard negatives at random positions in a line."""
        pick = self._random.choice
        kind = pick(["name", "name", *CUES])
        positives = pick(
            [self._announced, self._announced, self._address, self._evident]
        )(kind)
        negatives = pick([self._unannounced, self._unannounced, self._filler])(kind)

        phrases: list[_Phrase] = [[(word, None)] for word in background.split()]
        for phrase in positives + negatives:
            punctuation = [(pick(["", "", "", ",", "."]), None)]
            phrases.insert(self._random.randint(0, len(phrases)), phrase + punctuation)
        text, spans = "", []
        for phrase in phrases:
            for part, kind in phrase:
                spans += [Span(kind, len(text), len(text) + len(part))] if kind else []
                text += part
            text += " "
        return text, spans + find_pattern_spans(text)

    def _announced(self, kind: str) -> list[_Phrase]:
        first, *rest = self._mentions(kind)
        cue = self._random.choice(CUES[kind])
        cue = self._random.choice(
            [cue, cue, cue.rstrip(".:"), cue[0].upper() + cue[1:]]
        )
        return [
            [(f"{cue} ", None), (first, kind)],
            *([(mention, kind)] for mention in rest),
        ]

    def _unannounced(self, kind: str) -> list[_Phrase]:
        return [[(mention, None)] for mention in self._mentions(kind)]

    def _address(self, _: str) -> list[_Phrase]:
        """Generate an email address and mentions that can only be identified through it."""
        first_name = self._word()
        last_name = self._word()
        host = self._word()
        local_part, *mentions = self._random.choice(
            [
                [
                    f"{first_name}.{last_name}",
                    (f"{first_name} {last_name}".title(), "name"),
                ],
                [
                    f"{first_name}.{last_name}",
                    (last_name.title(), "name"),
                    (first_name.title(), "name"),
                ],
                [handle := self._handle(), (handle, "handle")],
                [first_name, (first_name, None)],
            ]
        )
        return [
            [(f"{local_part}@{host}.example", None)],
            *([mention] for mention in mentions),
        ]

    def _evident(self, _: str) -> list[_Phrase]:
        """Generate PII that is identifiable by its format alone."""
        at, dot = self._random.choice(
            [("at", "dot"), ("[at]", "[dot]"), ("(at)", "(dot)")]
        )
        local_part = self._random.choice([self._word, self._handle])()
        tld = self._random.choice(DOMAINS)
        kind, template = self._random.choice(UNAMBIGUOUS_FORMATS)
        choices = [
            (f"{local_part} {at} {self._word()} {dot} {tld}", "email"),
            (self._filled(template), kind),
            (self._filled(self._random.choice(PATTERN_FORMATS)), None),
            (self._card(valid=True), None),
        ]
        return [[choice] for choice in self._random.sample(choices, 2)]

    def _filler(self, kind: str) -> list[_Phrase]:
        """Generate negatives: non-PII numbers, titles, repeated words and cues without PII."""
        pick = self._random.choice
        count = self._random.randint(2, 8)
        repeated_word = pick([str.lower, str.title])(
            pick([self._word(), pick(CUE_FRAGMENTS)])
        )
        choices = [
            self._filled(pick(NON_PII_FORMATS)),
            self._filled(pick(NON_PII_FORMATS)),
            self._card(valid=False),
            " ".join(
                self._word().title() + pick(["", "", ",", "."]) for _ in range(count)
            ),
            " ".join(pick([str.title, str.upper])(self._word()) for _ in range(count)),
            " ".join([repeated_word + pick(["", "", ".", ","])] * 2 * count),
            f"{pick(CUES[kind])} {self._word()}",
            f"{pick([str.lower, str.title])(pick(CUE_FRAGMENTS))} {self._mentions(kind)[0]}",
            f" {pick(['at', 'at', 'dot'])} ".join(
                self._word() for _ in range(1 + count // 2)
            ),
        ]
        return [[(choice, None)] for choice in self._random.sample(choices, 3)]

    def _mentions(self, kind: str) -> list[str]:
        """Generate a value of the given kind and up to three further mentions of it."""
        repeats = range(self._random.choice([0, 1, 1, 2, 3]))
        if kind == "name":
            parts = [self._word().title() for _ in range(self._random.randint(1, 2))]
            full_name = " ".join(parts)
            return [
                full_name,
                *(self._random.choice([full_name, *parts]) for _ in repeats),
            ]
        if kind == "handle":
            return [self._handle()] * (1 + len(repeats))
        if kind == "credential":
            return [self._credential()] * (1 + len(repeats))
        number = self._filled(self._random.choice(NUMBER_FORMATS[kind]))
        variants = number, re.sub(r"\W", "", number)
        return [number, *(self._random.choice(variants) for _ in repeats)]

    def _word(self) -> str:
        pick = self._random.choice
        syllables = range(self._random.randint(2, 4))
        return "".join(pick("bdfgklmnprstvz") + pick("aeiou") for _ in syllables)

    def _handle(self) -> str:
        pick = self._random.choice
        number = self._filled("9" * self._random.randint(1, 4))
        return self._word() + pick(
            [number, pick("._") + number, pick("._") + self._word()]
        )

    def _credential(self) -> str:
        pick = self._random.choice
        letters = pick(["abcdef", string.ascii_letters, string.ascii_uppercase])
        rest = self._random.choices(
            letters + string.digits, k=self._random.randint(6, 70)
        )
        return pick(letters) + pick(string.digits) + "".join(rest)

    def _card(self, *, valid: bool) -> str:
        while passes_luhn(digits := self._filled("9" * 16)) != valid:
            continue
        return self._random.choice(["", " ", "-"]).join(re.findall("....", digits))

    def _filled(self, template: str) -> str:
        charsets = {"9": string.digits, "A": string.ascii_uppercase}
        return "".join(
            self._random.choice(charsets.get(symbol, symbol)) for symbol in template
        )
