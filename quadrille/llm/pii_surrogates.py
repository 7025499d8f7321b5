"""Generate labelled sentences by inserting synthetic PII into lines of an unannotated corpus.

All values are randomly generated, not taken from real people.
"""

import random
import re
import string

from quadrille.llm.pii_patterns import (
    Span,
    exclude_overlapping,
    luhn_sum,
    pattern_spans,
)

# Format templates for each entity kind. Braces mark a randomly filled placeholder and "#" a
# random digit. Templates under None are hard negatives: they resemble PII but are not.
_TEMPLATES = {
    "email": (
        "{word}@{word}.{tld}|{word}.{word}@{word}.{tld}|{word}.##@{word}#.{word}.{tld}"
        "|{word} at {word} dot {tld}|{word} [at] {word} [dot] {tld}|{word}(at){word}(dot){tld}"
    ),
    "ip": "{octet}.{octet}.{octet}.{octet}|{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
    "card": "{card}",
    "phone": (
        "+# (###) ###-####|+## ## #### ####|(###) ###-####|###-###-####|###.###.####"
        "|0## #### ####|0# ## ## ## ##"
    ),
    "name": "{given} {family}|{given} {Word}",
    "address": "{house} {Word} {road}|{house} {family} {road}|{house} {Word} {Word} {road}",
    "ssn": "###-##-####",
    "secret": "{digest}|{key}",
    None: (
        "#.#|#.#.#|v#.##|19##|20##|20##-0#-1#|##/##/20##|##:##|$##.##|#,###,###|#|##|###|######"
        "|#########|###-###|19##-20##|##%|#.####|3##.{octet}.4##.{octet}|## ## ## ###|{no_card}"
        "|{Word} {Word}|{Word} {Word} {Word}|{Word} {Word}, {Word} #.#|{house} {Word}|{word}##"
    ),
}
_LEAD_INS = {
    "email": "||Email: |write to ",
    "ip": "||from |IP ",
    "card": "||card number |Visa ",
    "phone": "||Tel: |call |phone ",
    "name": "|||Dear |my name is |signed by |Name: ",
    "address": "||lives at |Address: |ship to ",
    "ssn": "|SSN |SSN: |social security number ",
    "secret": 'token = "|api_key = "|secret: |password = "|API_KEY=|Bearer ',
    None: "||||version |Version |page |order |in |ISBN |see ",
}
_PLACEHOLDER_VALUES = {
    "tld": "com org net edu io de fr es",
    "given": "Anna Ben Carlos Claire David Elena Emma Fatima Hans James Jane Jean John Laura Luis"
    " Maria Mary Michael Mohammed Olivia Paul Peter Priya Robert Sarah Sofia Thomas Wei",
    "family": "Brown Chen Davis Dubois Garcia Johnson Jones Khan Lee Lopez Martin Miller Patel"
    " Rossi Schmidt Smith Taylor Weber Williams Wilson",
    "road": "Street Avenue Road Lane Drive Boulevard St Ave Rd",
    "title": "Mr. Mrs. Ms. Dr. Prof. Mr Dr Herr Frau Mme Sr. Sra.",
}


def insert_surrogates(line: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert two entities and two hard negatives into ``line``; return the text and all spans."""
    parts = [(word, None) for word in line.split()]
    kinds = [kind for kind in _TEMPLATES if kind]
    for kind in (*rng.choices(kinds, k=2), None, None):
        parts.insert(rng.randint(0, len(parts)), (None, kind))
    text, spans = "", []
    for word, kind in parts:
        if word is None:
            prefix, word = _generate_surrogate(kind, rng)
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(word)))
            word += (
                '"'
                if prefix.endswith('"')
                else rng.choice(["", "", "", ".", ",", "!", "*"])
            )
        text += word + " "
    return text, spans + exclude_overlapping(spans, pattern_spans(text))


def _generate_surrogate(kind: str | None, rng: random.Random) -> tuple[str, str]:
    prefix, template = (
        rng.choice(table[kind].split("|")) for table in (_LEAD_INS, _TEMPLATES)
    )
    if kind == "name" and rng.random() < 0.4:
        prefix = _fill_placeholder("title", rng) + " "
        template = rng.choice(["{Word}", "{family}", "{Word} {Word}", template])
    template = re.sub("#", lambda _: rng.choice(string.digits), template)
    return prefix, re.sub(
        r"\{(\w+)\}", lambda match: _fill_placeholder(match[1], rng), template
    )


def _fill_placeholder(name: str, rng: random.Random) -> str:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    match name:
        case "word":
            return random_string(string.ascii_lowercase, rng.randint(3, 9))
        case "Word":
            return _fill_placeholder("word", rng).capitalize()
        case "octet" | "house":
            return str(
                rng.randint(1, rng.choice([9, 99, 255 if name == "octet" else 9999]))
            )
        case "hex":
            return f"{rng.getrandbits(16):x}"
        case "digest":
            return random_string("0123456789abcdef", rng.choice([32, 40, 64]))
        case "key":
            letters = rng.choice([string.ascii_uppercase, string.ascii_letters])
            return random_string(
                letters + string.digits, rng.randint(19, 39)
            ) + rng.choice(string.digits)
        case "card" | "no_card":
            payload = rng.choice("3456") + random_string(string.digits, 14)
            digits = payload + str(
                (-luhn_sum(payload + "0") + (name == "no_card")) % 10
            )
            return rng.choice(["", "", " ", "-"]).join(re.findall("....", digits))
    return rng.choice(_PLACEHOLDER_VALUES[name].split())
