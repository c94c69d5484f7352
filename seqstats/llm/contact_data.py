"""Candidates for names, postal addresses, bank accounts, national phone numbers and short
passwords, with the votes of four weak labelers on each: the form of the text, a list of known
words, the words before it, and signs that speak against it."""

from __future__ import annotations

import re
from collections.abc import Iterator

KINDS = ("iban", "tel", "address", "name", "secret")
Votes = tuple[int, int, int, int]
CONTEXT = 32
UPPER, LOWER = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"
WORD = rf"[{UPPER}][{LOWER}]+(?:['’-][{UPPER}]?[{LOWER}]+){{0,3}}"

IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
IBAN_LENGTH = dict(AT=20, BE=16, CH=21, CZ=24, DE=22, DK=18, ES=24, FI=18, FR=27, GB=22, GR=27, HU=28, IE=22, IT=27, LU=20, NL=18, NO=15, PL=28, PT=25, RO=24, SE=24)
ACCOUNT = re.compile(r"(?i)\b(?:iban|account|konto|compte|cuenta)\b[^\n]{0,12}$")

PHONE = re.compile(r"(?<![\w+./:-])(?:\([0-9]{2,5}\)|[0-9]{2,12})(?:[ /.-]{1,2}[0-9]{2,8}){0,5}(?![\w]|[./:-][0-9])")
NATIONAL = re.compile(r"\(?[2-9][0-9]{2}\)?[ .-]{1,2}[2-9]?[0-9]{2,3}[ .-][0-9]{4}|\(?0[1-9][0-9() /.-]{7,16}|[6-9][0-9]{2}(?: [0-9]{3}){2}|[6-9][0-9]{2}(?: [0-9]{2}){3}")
CALL = re.compile(r"(?i)\b(?:tel|phone|telephone|telefon|téléphone|teléfono|mobile|mobil|móvil|portable|handy|cell|fax|call|text)\b[^\n0-9]{0,12}$")
DATE = re.compile(r"(?:19|20)[0-9]{2}[ /.-][0-9]{1,2}[ /.-][0-9]{1,2}|[0-9]{1,2}[ /.-][0-9]{1,2}[ /.-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2} ?[/-] ?(?:19|20)[0-9]{2}")

STREET = r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Terrace|Way|Place)\b"
ADDRESS = re.compile(
    rf"(?<![\w.])(?:[0-9]{{1,5}}[a-zA-Z]? (?:{WORD} ){{1,3}}{STREET}"
    rf"|[0-9]{{1,4}},? (?:rue|avenue|boulevard|place|chemin|quai|allée) (?:(?:de|du|des|la|le|les) )*(?:[ld]['’])?{WORD}(?:[ -]{WORD}){{0,4}}"
    rf"|(?:{WORD}[ -])?[{UPPER}][{LOWER}]*(?:straße|strasse|str\.|weg|platz|allee|gasse|Straße) [0-9]{{1,4}}[a-z]?\b"
    rf"|(?:Calle|Avenida|Plaza|Paseo) (?:(?:de|del|la|las|los|el) )*{WORD}(?: {WORD}){{0,4}},? [0-9]{{1,4}}\b)")
TAIL = re.compile(rf",? (?:[0-9]{{4,5}} {WORD}|{WORD}(?: {WORD})?,? [A-Z]{{2}} [0-9]{{5}})")
LIVES = re.compile(r"(?i)\b(?:address|adresse|anschrift|dirección|lives? (?:at|in)|wohnt|wohnhaft|habite|vive en|ship to)\b[^\n]{0,12}$")

NAME = re.compile(rf"(?<!\w){WORD}(?: (?:(?:van|von|de|der|del|di|la) ){{0,2}}(?:[{UPPER}]\.|{WORD})){{0,4}}(?!\w)")
FIRST_NAMES = frozenset("""
Aaron Adam Agnes Ahmed Alain Alejandro Alex Alexander Alexandra Alice Alicia Amanda Amy Ana Andrea Andreas Andrew Angela Anita Anja Anke Ann Anna Anne
Anthony Antoine Antonio Barbara Beatriz Ben Benjamin Bernd Birgit Brian Camille Carla Carlos Carmen Carol Caroline Catherine Charles Chloé Christian
Christina Christine Christopher Claire Claudia Cristina Daniel David Deborah Dennis Diana Diego Dieter Donald Donna Dorothy Edward Elena Elizabeth Emily
Emma Eric Erika Eva Fatima Felix Fernando Florian Francisco Franck François Françoise Frank Franz Frédéric Gabriel George Gerhard Giulia Grace Günter Hans
Heike Helen Helga Henri Henry Hugo Ibrahim Ines Ingrid Isabel Isabelle Jack Jacob Jacques James Jan Jane Janet Javier Jean Jennifer Jessica Jesús Joan
John Jonas Jonathan Jorge Joseph José Joshua Juan Julia Julie Julien Jürgen Karen Karin Karl Katharina Kevin Klaus Kumar Lars Laura Laurent Léa Linda Lisa
Louis Louise Lucas Lucía Luis Luke Manuel Manon Marc Marco Margaret Maria Marie Mario Mark Markus Marta Martin Mary Matthew Matthias Max Mei Melissa Michael
Michel Michelle Miguel Mohamed Mohammed Monika Nancy Natalie Nathalie Nicolas Nicole Nina Olga Oliver Pablo Patricia Patrick Paul Paula Pedro Peter Petra
Philippe Pierre Pilar Priya Rachel Rafael Ralf Raúl Rebecca Renate Richard Robert Roberto Rosa Ruth Ryan Sabine Samuel Sandra Sara Sarah Scott Sebastian
Sergio Simon Sofia Sophie Stefan Stephanie Stephen Steven Susan Susanne Sylvie Teresa Thomas Timothy Tobias Tom Ursula Uwe Victoria Virginie Walter Wei
Werner William Wolfgang Yusuf Yves Álvaro Ángel""".split())
TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Professor Herr Frau Señor Señora Monsieur Madame Mme".split())
TITLED = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|M)\. $")
CALLED = re.compile(r"(?i)(?:\b(?:my name is|name is|ich heiße|mein name ist|je m['’]appelle|me llamo)|\b(?:name|nom|nombre|contact|signed|sincerely|regards)\s?[:,])\s{0,2}$")
#: The last words of both patterns, looked up first as that is faster.
BEFORE_NAMES = frozenset("mr mrs ms dr prof sr sra m is heiße ist m'appelle m’appelle llamo name nom nombre contact signed sincerely regards".split()) | {""}
NO_PERSON = re.compile(r"\b(?:Street|Road|Avenue|University|College|School|Hospital|Church|Inc|Ltd|GmbH|Corp|Company|Bank|River|Lake|Island|City|County|Airport|Park|Day|Prize|January|February|March|April|May|June|July|August|September|October|November|December)\b")

PASSWORD = re.compile(r"(?i)\b(password|passwd|pwd|passwort|kennwort|contraseña|mot de passe|passcode|pin|token|secret|api[_ -]?key|credential)\b[\"']?(\s?[:=]\s?| is | ist | est | es )[\"']?([^\s\"',;<>]{4,64})")
#: One of these is in every announcement of a password, in lower case.
SECRET_WORDS = ("pass", "pwd", "kennwort", "contraseña", "pin", "token", "secret", "key", "credential")
DIGIT = re.compile("[0-9]")
VALID = str.maketrans({c: str(ord(c) - 55) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _person(text: str, m: re.Match) -> tuple[int, int, Votes] | None:
    """The name in a run of capitalised words: from a known first name or after a title."""
    words, start = m[0].split(" "), m.start()
    before = text[max(0, start - CONTEXT) : start]
    last = before.split()[-1:]
    announced = bool(last and last[0].lower().rstrip(".:,") in BEFORE_NAMES and (TITLED.search(before) or CALLED.search(before)))
    while words and not announced and words[0] not in FIRST_NAMES:
        announced = words[0] in TITLES
        start += len(words.pop(0)) + 1
    if not words or (len(words) == 1 and not announced):
        return None
    known = words[0] in FIRST_NAMES
    return start, m.end(), (1 if len(words) > 1 else 0, int(known), int(announced), -1 if NO_PERSON.search(" ".join(words)) else 0)


def contact_candidates(text: str) -> Iterator[tuple[int, int, str, Votes]]:
    """``(start, end, kind, votes)`` of every candidate in a text."""
    if DIGIT.search(text):
        yield from _numbered(text)
    for m in NAME.finditer(text):
        if found := _person(text, m):
            yield found[0], found[1], "name", found[2]
    lower = text.lower()
    if not any(word in lower for word in SECRET_WORDS):
        return
    for m in PASSWORD.finditer(text):
        value = m[3].rstrip(".)")
        if 4 <= len(value) < 12:
            plain = value.isalpha() and (value.islower() or value.istitle())
            assigned = m[2].strip() in (":", "=")
            yield m.start(3), m.start(3) + len(value), "secret", (1 if not plain else 0 if m[2].strip() == "=" else -1, 0, int(assigned), 0)


def _numbered(text: str) -> Iterator[tuple[int, int, str, Votes]]:
    """Candidates of the kinds that have digits in any case."""
    before = lambda m: text[max(0, m.start() - CONTEXT) : m.start()]
    for m in IBAN.finditer(text):
        # What follows the account may look like more of it; its country tells where it ends.
        places = [i for i, c in enumerate(m[0], m.start()) if c != " "][: IBAN_LENGTH.get(m[0][:2])]
        end = places[-1] + 1
        code = text[m.start() : end].replace(" ", "")
        valid = int((code[4:] + code[:4]).translate(VALID)) % 97 == 1
        yield m.start(), end, "iban", (1 if valid else -1, 1 if IBAN_LENGTH.get(code[:2]) == len(code) else 0, int(bool(ACCOUNT.search(before(m)))), 0 if valid else -1)
    for m in PHONE.finditer(text):
        if 7 <= sum(c.isdigit() for c in m[0]) <= 13:
            called = bool(CALL.search(before(m)))
            yield m.start(), m.end(), "tel", (1 if NATIONAL.fullmatch(m[0]) else 0 if called else -1, 0, int(called), -1 if DATE.fullmatch(m[0]) else 0)
    for m in ADDRESS.finditer(text):
        tail = TAIL.match(text, m.end())
        yield m.start(), tail.end() if tail else m.end(), "address", (1, 1, int(bool(LIVES.search(before(m)))), 0)
