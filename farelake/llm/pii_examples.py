"""Synthetic training examples for the PII model, for use when no annotated text is available.

Fake PII values and hard negatives are inserted among ordinary words. No real personal data is used.
"""

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from farelake.llm.pii_patterns import Span, luhn_sum


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: Sequence[Span]


# Templates per PII kind. Angle brackets delimit the value and braces list alternatives. # is a
# digit, ~ a Luhn check digit, $ a number up to 255, % a hexadecimal digit, ^ an uppercase letter,
# & an alphanumeric string, * a word and ! a capitalised word.
_PII_TEMPLATES = {
    "email": [
        "{||mail |Email: }<*{|.*|.##|_*|##}@{*|*#|*.*|*#.*}.{com|org|net|de|fr}>",
        "<*{|.*|##}{ [at] | (at) |[at]}*{ [dot] | (dot) |.}{com|org|net}>",
        "<*{|.*|##} at * dot {com|org|net}>",
    ],
    "ip": [
        "{||from |IP }<$.$.$.$>",
        "<####:%%%#:%%#%:#%%%:%%%#:%#%%:%%#%:%%%#>",
        "<{fe80|2001:db8}::%%%#{|:%%#%}>",
    ],
    "card": [
        "{||card |Visa }<{###############~|#### #### #### ###~|####-####-####-###~|3### ###### ####~}>",
        "{card|Card:|card number|card no.} <{################|#### #### #### ####}>",
    ],
    "phone": [
        "{||call |Tel. }<{+# (###) ###-####|+## ## #### ####|+## # ## ## ## ##|+###########}>",
        "{||call |phone: }<{(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##}>",
        "{call|phone|Phone:|tel.|Tel:|mobile|fax} <{##########|###-####|0### #######|### ### ###}>",
    ],
    "secret": [
        '{token|secret|password|api_key|TOKEN}{ = |=|: }"<&>"',
        "{token|secret|password|api_key}{=|: }<&>",
        "Bearer <&>",
    ],
    "ssn": ["{||SSN |ssn: }<###-##-####>"],
    "iban": [
        "{|IBAN |IBAN: }<^^## #### #### #### ####{| ##| ####}>",
        "IBAN{ |: }<^^####################>",
    ],
    "name": [
        "{Mr|Mrs|Ms|Dr|Prof}{.|} <!{| !}>",
        "{My|my|her|his|their} name is <!{| !}>",
    ],
    "address": [
        "{|at }<{#|##|###|####} !{| !} {Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave}>"
    ],
}

# Templates for values that resemble PII but should not be detected.
_HARD_NEGATIVE_TEMPLATES = [
    "{#|##|###|####|#####|######|########|##########|############}",
    "{|order |ref. }{################|#### #### #### ####|####################}",
    "{|version |Version |v|^^ ^^-^^ }{#|#.#|#.##|#.#.#|##.#.####|#.#.####.#|7##.$.9##.$}",
    "{####-##-##|##/##/####|##.##.####|##:##|##:##:##|####-####|(####)|[##]|##-##|###-###}",
    "{#,###|##,###.##|### ###|#.###.###|+#|-##.#|+## ###|# # ## #|## ## ### ##}",
    "{*#|^#|*-##|##th|@*|* @ ##.##|ISBN ###-#-####-####-#|commit &|&}",
]

_SUFFIXES = [
    "",
    "",
    "",
    "",
    ".",
    ",",
    ";",
    ")",
    "!!",
    ".\n",
    "\n",
    " |",
    "***",
    "###",
    "%%%",
]


def generate_synthetic_examples(
    words: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate short texts from ``words`` and random words, each with one or two filled templates."""
    rng = random.Random(seed)

    def sample_word() -> str:
        if words and rng.random() < 0.7:
            return rng.choice(words)
        return rng.choice([str.lower, str.lower, str.title])(_generate_random_word(rng))

    examples = []
    for _ in range(num_examples):
        text, spans = "", []
        for _ in range(rng.randint(1, 2)):
            text += "".join(f"{sample_word()} " for _ in range(rng.randint(0, 5)))
            kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.55 else None
            rendered = _fill_template(
                rng.choice(_PII_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES),
                rng,
            )
            if kind:
                spans.append(
                    Span(
                        kind,
                        len(text) + rendered.index("<"),
                        len(text) + rendered.index(">") - 1,
                    )
                )
            text += f"{re.sub('[<>]', '', rendered)}{rng.choice(_SUFFIXES)} "
        examples.append(
            Example(
                text + " ".join(sample_word() for _ in range(rng.randint(0, 5))), spans
            )
        )
    return examples


def _generate_random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    alphabet = rng.choice(
        [string.digits + "abcdef", string.ascii_letters + string.digits * 2]
    )
    generators = {
        "#": lambda: rng.choice(string.digits),
        "$": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "%": lambda: rng.choice(string.digits + "abcdef"),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "&": lambda: "".join(rng.choices(alphabet, k=rng.randint(16, 48))) + "0",
        "*": lambda: _generate_random_word(rng),
        "!": lambda: _generate_random_word(rng).title(),
    }
    variant = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    rendered = "".join(
        generators[char]() if char in generators else char for char in variant
    )
    return rendered.replace(
        "~", str(-luhn_sum(re.sub("[^0-9]", "", rendered) + "0") % 10)
    )
