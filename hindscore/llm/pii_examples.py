"""A small labelled training set for the PII tagger, for users who have none of their own.

All names, addresses, numbers and secrets are synthetic, generated from the templates below.
"""

import random
import re
import string

import pyarrow as pa

# Template placeholders: 9 is a digit, H and G a lowercase and an uppercase hex digit, Z any letter or digit,
# W a word and C a capitalised word.
FORMATS = {
    "email": [
        "W@W.com",
        "W.W@W.org",
        "W.99@W9.W.net",
        "C.C@W.W.com",
        "W_W9@W-W.de",
        "W [at] W [dot] org",
        "W(at)W.com",
    ],
    "ip": [
        "199.199.9.99",
        "99.99.199.199",
        "19.9.9.9",
        "199.99.99.199",
        "HHHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
        "HHHH:HHH::HHHH:HH",
    ],
    "card": [
        "9999999999999999",
        "999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+99 99 9999 9999",
        "+99999999999",
        "09 99 99 99 99",
    ],
    "name": ["C C", "C C", "C", "C C-C"],
    "secret": [
        "H" * 40,
        "H" * 40,
        "G" * 40,
        "H" * 32,
        "H" * 64,
        "Z" * 32,
        "Z" * 44,
        "W_" + "Z" * 36,
    ],
}

# Text that may precede each kind. Names and secrets have no distinctive shape, so they always get a cue word.
CONTEXT_PREFIXES = {
    "email": ["", "", "email:", "write to"],
    "ip": ["", "", "IP", "host"],
    "card": ["", "", "card", "Visa"],
    "phone": ["", "", "", "Tel.", "phone:", "call", "fax", "mobile"],
    "name": [
        "Mr.",
        "Mrs.",
        "Ms",
        "Dr.",
        "Prof.",
        "Dear",
        "Herr",
        "Frau",
        "Mme",
        "Sr.",
        "Sra.",
        "Name:",
        "Signed,",
    ],
    "secret": [
        'token = "',
        'TOKEN = "',
        "token:",
        'api_key = "',
        'secret = "',
        "secret:",
        "password:",
        "Bearer",
    ],
}

# Hard negatives: text that resembles PII but is not.
NON_PII_FORMATS = [
    "9",
    "99",
    "999",
    "1999",
    "in 2099",
    "year 1999",
    "1999-2099",
    "2099-09-19",
    "19/09/2099",
    "19:59",
    "19:59:59",
    "9.9",
    "Version 9.9",
    "version 9.9.9",
    "build 99999",
    "$99.99",
    "99%",
    "9,999,999",
    "total 99 999",
    "page 999",
    "order 99999999",
    "invoice 999-9999",
    "ISBN 999-9-99-999999-9",
    "9999999999999",
    "commit " + "H" * 40,
    "H" * 32,
    "H" * 7,
    "W.com",
    "https://W.org/W/999",
    "@W",
    "at W",
    "at the W",
    "W dot W",
    "C C",
    "C C C",
    "C. C. C",
    "the C C",
    "W | W | W",
    "the name of W",
    "call W",
    "9 99 9",
    "1999, 1999, 2099",
    "H" * 40,
    "a token of W",
    "token W",
    "the secret W",
    "password W",
    'W = "W"',
    'token = "W"',
]

FILLER_WORDS = (
    "the of and to in is for with on was at by from der und die le les que el".split()
)
TRAILING_PUNCTUATION = ["", "", "", "", "", "", ",", ".", ".", "!", "!!", ";", "*", "%"]

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "H": lambda: rng.choice("0123456789abcdef"),
        "G": lambda: rng.choice("0123456789ABCDEF"),
        "Z": lambda: rng.choice(string.ascii_letters + string.digits),
        "W": lambda: _random_word(rng),
        "C": lambda: _random_word(rng).capitalize(),
    }
    return re.sub("[9HGZWC]", lambda match: generators[match[0]](), template)


def _with_check_digit(number: str) -> str:
    """Replace the last digit of a card number with a valid Luhn check digit."""
    digits = [int(digit) for digit in re.findall("[0-9]", number)][-2::-1]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return f"{number[:-1]}{-luhn_sum % 10}"


def _random_prose(rng: random.Random) -> str:
    words = [
        rng.choice([rng.choice(FILLER_WORDS), _random_word(rng)])
        for _ in range(rng.randint(0, 4))
    ]
    case_fns = rng.choices(
        [str.lower, str.capitalize, str.upper], [7, 2, 1], k=len(words)
    )
    return "".join(
        f"{case_fn(word)}{rng.choice(TRAILING_PUNCTUATION)} "
        for case_fn, word in zip(case_fns, words)
    )


def generate_labelled_examples(n_lines: int = 900, seed: int = 0) -> pa.Table:
    """Generate lines of ``text`` labelled with their PII ``spans``. The output is deterministic."""
    rng, rows = random.Random(seed), []
    for _ in range(n_lines):
        text, spans = _random_prose(rng), []
        for kind in rng.choices([*FORMATS, *[None] * len(FORMATS)], k=3):
            prefix = rng.choice(CONTEXT_PREFIXES[kind]) if kind else ""
            quote = '"' * prefix.endswith('"')
            text += prefix if quote else f"{prefix} ".lstrip()
            value = _fill_template(
                rng, rng.choice(FORMATS[kind] if kind else NON_PII_FORMATS)
            )
            if kind == "card":
                value = _with_check_digit(value)
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
            text += (
                f"{value}{quote}{rng.choice(TRAILING_PUNCTUATION)} {_random_prose(rng)}"
            )
        rows.append({"text": text.rstrip(), "spans": spans})
    return pa.Table.from_pylist(
        rows, pa.schema([("text", pa.string()), ("spans", pa.list_(SPAN_TYPE))])
    )
