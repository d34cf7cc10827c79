"""Synthetic training examples to bootstrap the PII tagger when no annotated text is available.

Each example surrounds generated entities or hard negatives (look-alikes that must not be tagged) with filler words.
Supplement or replace them with real annotations before relying on the tagger for names and addresses.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.batches import map_last_column
from farehouse.llm.stop_words import STOP_WORDS

# Template syntax: "|" separates alternatives. "#" is a digit, "^" an uppercase letter, "~" a lowercase letter or digit,
# "&" a hex digit and "*" a punctuation character. "{w}" is a random word and "{W}" a capitalized one. Any other name
# in braces is a key of `_TEMPLATE_PARTS`.
_TEMPLATE_PARTS = {
    "month": "January|February|March|April|May|June|July|August|September|October|November|December",
    "day": "#|##",
    "date": "####-##-##|{day}/{day}/####|{day}.{day}.####|{day} {month} ####|{month} {day}, ####",
    "street": "Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd",
    "domain": "com|org|net|de|fr|es|edu",
    "user": "{w}|{w}.{w}|{w}##|{w}_{w}",
    "title": "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr|Herr|Frau|Monsieur|Madame|Sr.|Sra.",
    "key": "password|Password|passwd|token|secret|api_key|apikey|access_token|^^^_SECRET|^^^_^^^^^^_KEY",
    "assigned": "{key}=|{key}: |{key} = |{key} = \"|{key}='|{key} is ",
    "name": "{W} {W}|{W} {W}|{W}|{W} ^. {W}|{W} {W}-{W}|O'{W}|{W} O'{W}",
    "house": "#|##|##|###|####",
    "spelled": " [at] {w} [dot] |(at){w}.| at {w} dot |[at]{w}[dot]| (at) {w} (dot) | @ {w}.",
    "noise": "~~~~~#~~~~|~~~~~~~#~~~~~~~~~~",
    "group": "&&&&|&&&&|&&&|&&|#",
    "words": "{W}|{W} {W}|{W} {W} {W}|{W}, {W}|{W} {W} {W} {W} {W} {W}",
    "sentence": "{W}.|{W} {w}.|{W} {w}, {w} {w}.|{W} {w} {w} {w} {w} {w} {w}.",
    "code": "{w}|{w}|~|~|{W}|{w}#|{w}_{w}|~#|~###|#~|###~|#x&&|#.#e##|#####|^^^#|{w}##",
    "glue": " | |*|*|**| * | *|* | = | == |=|: |.|, |(|) | += | = \"|='",
}
# Each entry is (entity type, context prefix templates, value templates).
_ENTITY_TEMPLATES = (
    ("person", "{title} ", "{name}"),
    (
        "person",
        "my name is |My name is |Name: |signed by |Dear |Regards, |Sincerely, ",
        "{name}",
    ),
    (
        "person",
        "contact |Contact: |ask for |Author: |patient |customer ",
        "{W} {W}|{W} ^. {W}",
    ),
    (
        "address",
        "||lives at |Address: |send it to ",
        "{house} {W} {street}|{house} {W} {W} {street}",
    ),
    (
        "address",
        "||Adresse: ",
        "{house} rue {W}|Calle {W} {house}|{W} Straße {house}|{W}straße {house}",
    ),
    (
        "birthdate",
        "born |born on |DOB: |date of birth: |Date of birth |geboren am |né le |nacido el ",
        "{date}",
    ),
    (
        "telephone",
        "||call |call me at |phone: |Tel. |fax ",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##",
    ),
    (
        "telephone",
        "call |phone: |Tel. |Tel: |fax |mobile ",
        "0## ########|(###) ### ####|### ### ####|##########",
    ),
    (
        "ipv6",
        "||from |host ",
        "&&&&:{group}:{group}:{group}:{group}:{group}:{group}:{group}|&&&&:{group}::{group}",
    ),
    ("mac", "||MAC |device ", "&&:&&:&&:&&:&&:&&|##:#^:^#:#^:##:^^"),
    ("mailbox", "||write to |email: |contact ", "{user}{spelled}{domain}"),
    ("ssn", "||SSN |SSN: |social security number ", "###-##-####"),
    (
        "iban",
        "||IBAN |IBAN: |account ",
        "^^## #### #### #### #### ##|^^## ^^^^ #### #### #### ##",
    ),
    ("iban", "IBAN |IBAN: |IBAN is ", "^^####################|^^##^^^^##############"),
    ("secret", "{assigned}", "{w}#|{w}##|{W}###|{W}#{w}|{noise}"),
    (
        "secret",
        "{assigned}",
        "{noise}|{noise}{noise}|^{noise}^|#^##^^#^^^#^^#^^^^#^^#^^^#|{W}{W}/^#^^^^/{w}{W}^^^",
    ),
    (
        "secret",
        "||key ",
        "AKIA^^^#^^^^#^^^^^^^|AKIA^^^^^^#^^^^^^^^^|ghp_{noise}^{noise}|sk_live_{noise}^{noise}",
    ),
)
# Numbers, capitalized words and labels that resemble PII but must not be tagged.
_HARD_NEGATIVE_TEMPLATES = (
    "#|##|###|####|######|##########|################|#### #### #### ####|####-####-####-####|## ## ##|####-####"
    "|###.###.###.###|#.#|#.##.#|version #.#|version #|$##.##|#,###,###|##%|##:##|(####)|(##)|+## ##|ISBN ###-#-####-#"
    "|{date}|on {date}|since {date}|Date: {date}|born in ####|order ######|### {w} {w}|## {words}|{words} ##"
    "|{w} {words}|{w} {words}|the {words}|by {words}|is {words}|, {words}|{w} ^^^ {words}|{w}. {W}|{W}. {W}. {W}."
    "|{words}, {W} #.#|^^ ^^-^^ #.#|{W}: {w}|{W}: {words}|{w}={w}|{w} = ##|{w}: {w}##|{w}##|the {key} {w}|{key} is {w}"
    "|{w}=~~~~~~#~~~~~~~~~~~|~~~~~#~~~~~~~~~~~~~~~~~~|^^####|^^^^#^^^^^^#^^^^^^^^^^|@{w}|{w} at {w} {w}"
    "|{w} dot {w}|{w}.{domain}|https://{w}.{domain}/{w}|##:##:##|# {w} {W}|contact {W}"
    "|{sentence} {sentence} {sentence}|{w} {sentence} {sentence}|{w}, {sentence} {W}|{words} {sentence} {words}"
) + "|{code}{glue}{code}|{code}{glue}{code}{glue}{code}{glue}{code}" * 16
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase + string.digits,
    "&": "0123456789abcdef",
    "*": string.punctuation,
}
_COMMON_WORDS = sorted(STOP_WORDS)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 12_000, first_seed: int = 0
) -> DataFrame:
    """Generate `count` texts with labeled `spans` for `fit_span_tagger`. Each example is deterministic for its seed."""
    seeds_df = spark.range(
        first_seed, first_seed + count, numPartitions=1 + count // 4000
    )

    def generate_batch(seeds: pa.Array) -> list[tuple]:
        return list(
            zip(*(_generate_example(Random(seed)) for seed in seeds.to_pylist()))
        )

    return map_last_column(
        seeds_df,
        generate_batch,
        "text string, spans array<struct<start: int, end: int, kind: string>>",
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[int, int, str]]]:
    def generate_filler_words() -> list[str]:
        words = (
            rng.choice((rng.choice(_COMMON_WORDS), _random_word(rng)))
            for _ in range(rng.randrange(4))
        )
        return [
            word
            + rng.choice([""] * 16 + [",", ",", ".", " |", " -", "...", "**", "?!"])
            for word in words
        ]

    text = "".join(word + " " for word in generate_filler_words()).capitalize()
    spans = []
    for _ in range(rng.choice((1, 1, 2))):
        if rng.random() < 0.45:
            kind, prefix_template, value_template = rng.choice(_ENTITY_TEMPLATES)
            prefix = _fill_template(prefix_template, rng)
            value = _fill_template(value_template, rng)
            spans.append((len(text + prefix), len(text + prefix + value), kind))
            text += prefix + value + (prefix[-1] if prefix.endswith(("'", '"')) else "")
        else:
            text += _fill_template(_HARD_NEGATIVE_TEMPLATES, rng)
        text += " ".join(
            [rng.choice(("", "", "", ".", ",", "!", ";")), *generate_filler_words(), ""]
        )
    return text.rstrip(), spans


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[1] in ("w", "W"):
            return (
                _random_word(rng).capitalize() if match[1] == "W" else _random_word(rng)
            )
        return (
            _fill_template(_TEMPLATE_PARTS[match[1]], rng)
            if match[1]
            else rng.choice(_PLACEHOLDER_CHARSETS[match[0]])
        )

    return re.sub(
        r"\{(\w+)\}|[#^~&*]", expand_placeholder, rng.choice(template.split("|"))
    )


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
