"""Personal data replaced by surrogates of the same kind and form.

Each value gets a replacement made from a secret key: digits become other digits in the
same layout, a network address stays one, a name becomes another of the same gender and
script.  The same value always gets the same surrogate, so who is who stays clear.
Surrogates that two values would share, or that are themselves found in the corpus, are
made anew until none is left.
"""

from __future__ import annotations

import hmac
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylens.config import ensure_checkpoint_dir

# Common first names by script and gender; they are both what is looked for and what is put in.
# Other names are found by what stands before them.
NAMES = {
    "latin female": "Alice Amanda Anna Barbara Charlotte Christine Claire Elena Elizabeth Emily Emma Eva Hannah Helen Ingrid "
                    "Isabel Jane Julia Karen Laura Linda Lucia Maria Marie Mary Monica Nicole Olivia Patricia Rachel Sarah "
                    "Sophie Susan Teresa Ursula Victoria Jennifer Jessica Ashley Michelle Kimberly Lisa Nancy Betty Sandra Margaret "
                    "Donna Carol Ruth Sharon Deborah Stephanie Rebecca Cynthia Kathleen Amy Angela Melissa Brenda Pamela Samantha "
                    "Katherine Catherine Debra Janet Carolyn Heather Diane Joyce Evelyn Joan Kelly Lauren Martha Judith Cheryl Megan "
                    "Andrea Jacqueline Gloria Ann Anne Janice Alison Fiona Lucy Chloe Sophia Isabella Mia Amelia Abigail Madison Zoe "
                    "Natalie Sabine Petra Monika Katrin Katharina Heike Susanne Birgit Anja Silke Claudia Johanna Lena Lea Greta Frieda "
                    "Renate Gisela Brigitte Nathalie Isabelle Sylvie Valérie Céline Camille Chantal Françoise Hélène Jeanne Juliette "
                    "Léa Manon Aurélie Amélie Élodie Carmen Ana Pilar Dolores Josefa Rosa Cristina Marta Beatriz Raquel Sofía Lucía "
                    "María Mónica Inés Paula Alba Rocío Giulia Francesca Chiara Fatima Aisha Priya Mei Yuki".split(),
    "latin male": "Adam Albert Alexander Andrew Anthony Benjamin Carlos Charles Christopher Daniel David Edward Francis Frank "
                  "George Hans Henry Jack James John Joseph Jürgen Karl Louis Luis Mark Martin Michael Patrick Paul Peter "
                  "Philippe Pierre Richard Robert Samuel Stefan Steven Thomas Victor William Matthew Joshua Kenneth Kevin Brian Timothy "
                  "Ronald Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Gregory Raymond "
                  "Dennis Jerry Tyler Aaron Jose Nathan Douglas Zachary Kyle Noah Ethan Jeremy Walter Keith Roger Terry Sean Austin "
                  "Gerald Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Juan Ralph Roy Eugene "
                  "Tom Tim Jim Bob Bill Mike Steve Dave Ben Sam Max Oliver Simon Ian Graham Colin Neil Stuart Klaus Wolfgang Jan Jens "
                  "Uwe Dieter Günter Günther Heinz Helmut Manfred Rainer Ralf Sebastian Tobias Lukas Felix Jonas Florian Matthias Andreas "
                  "Christian Markus Bernd Jörg Jean Jacques Michel Alain Bernard Christophe Nicolas Julien Laurent Olivier François Éric "
                  "Frédéric Guillaume Antoine Étienne René André Gérard Antonio Manuel Javier José Jesús Miguel Ángel Pablo Sergio "
                  "Fernando Jorge Alberto Diego Rafael Pedro Ramón Enrique Andrés Marco Giovanni Giuseppe Mohammed Muhammad Ahmed Ali "
                  "Omar Hassan Raj Wei Hiroshi".split(),
    "cyrillic female": "Анна Валентина Вера Екатерина Елена Ирина Любовь Мария Надежда Наталья Ольга Светлана Татьяна".split(),
    "cyrillic male": "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей".split(),
    "greek female": "Αικατερίνη Άννα Βασιλική Ελένη Ιωάννα Μαρία Σοφία".split(),
    "greek male": "Αντώνιος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Family names are built from these parts, so that there are many.
FAMILY = {
    "latin": ("Al Bar Car Dal El Far Gar Hol Kar Lin Mar Nor Or Par Ros San Tor Val Wal Win".split(),
              "ber den der ing kin lan len mer nar ran ser ten ver vin wen".split(), "ez field man ner sen son stone ton well wood".split()),
    "cyrillic": ("Бел Вол Гор Дол Жар Зим Кар Лаз Мор Нов Пет Ром Сав Тар Фом".split(), "ав ан ар ен ер ил им ин ол ор".split(), ["ко", "енко", "чук", "ич"]),
    "greek": ("Αν Βαρ Γαλ Δελ Ζερ Καρ Λαμ Μαν Νικ Παπ Ραλ Σαρ Τσακ".split(), "αν αρ ελ εν ιλ ιν ολ ον".split(), ["ίδης", "άκης", "όπουλος"]),
}
KIND = {name: kind for kind, names in NAMES.items() for name in names}
# A word with a capital; parts of a name may follow a hyphen or an apostrophe.
CAPITAL = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
WORD = rf"{CAPITAL}(?:[^\W\d_]+|(?=['’]))(?:['’-]{CAPITAL}[^\W\d_]+)*"
FULL = rf"{WORD}(?:(?: {CAPITAL}\.)?(?: (?:von|van|de|del|der|den|la|le|di|da|dos|zu)){{0,3}} {WORD})*"
# What stands before a name: titles, a greeting (a comma follows the name), the end of a letter, an introduction.
TITLES = ("Mr Mrs Ms Miss Dr Prof Professor Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Господин Госпожа "
          "Κύριος Κυρία").replace(" ", "|")
GREETINGS = ("Dear Hi Hello Hey Liebe Lieber Hallo Cher Chère Bonjour Querido Querida Estimado Estimada Hola Дорогой Дорогая "
             "Уважаемый Уважаемая Αγαπητέ Αγαπητή").replace(" ", "|")
NOBODY = "Sir|Sirs|Madam|All|Everyone|Team|Friend|Friends|Customer|Reader|World|Welt|Monsieur|Madame|Señor|Señora|Damen"
# After a first name these tell a place, not a person.
PLACES = set("Station River Street Road Avenue Boulevard Lane Square Park Lake Island Islands Bay Beach Hill Hills Mountain Mountains "
             "Valley Creek Falls Forest Bridge Airport University College School Hospital Museum Library Church Cathedral Castle "
             "County City Town District Province Desert Canyon Texas Virginia Mississippi Florida Tennessee Ohio Georgia Alabama "
             "Straße Platz Bahnhof Fluss See Brücke Rue Gare Place Pont Calle Plaza Puente".split())
CLOSINGS = ("[Rr]egards|[Ss]incerely|[Bb]est wishes|Yours truly|Cheers|Grüßen?|Gruß|Cordialement|Saludos|Atentamente|С уважением|"
            "Με εκτίμηση")
INTRODUCTIONS = "[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут|[Μμ]ε λένε"
SECRETS = (r"passw(?:or)?d|passwort|passphrase|pwd|contraseña|mot de passe|api[_ -]?key|access[_ -]?key|private[_ -]?key|"
           r"secret(?:[_ -]?(?:access[_ -]?)?key)?|token")
# A key word followed by one of these is just talked about.
PROSE = "the|an?|of|to|is|in|for|and|or|this|that|der|die|das|eine?|la|le|el|une?|una"
HEX, V4 = "[0-9a-fA-F]{1,4}", r"(?:\d{1,3}\.){3}\d{1,3}"
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"AKIA[0-9A-Z]{16}\b|(?i:" + SECRETS + r""")["']?\s*(?:=>|:=|[:=])\s*"""
              r"""(?:"([^"\n]+)"|'([^'\n]+)'|(?!(?:""" + PROSE + r""")\b)([^\s"']\S*))""",
    "ip": rf"(?<![\d.:]){V4}(?![\d.]*\d)|(?<![\w:.])(?=[0-9a-fA-F]{{0,4}}:)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{6}}{V4}"
          rf"|(?:{HEX}(?::{HEX}){{0,6}})?::(?:{HEX}:){{0,6}}(?:{V4}|{HEX})|{HEX}(?::{HEX}){{0,6}}::)(?![\w:]|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}[-. ]\d{3}[-. ]\d{4}(?!\d)"
             # France; Germany, Britain and others with an area code; Spain.
             r"|(?<![\w.,-])(?:0[1-9](?:[ .-]?\d{2}){4}|\(0\d{1,4}\) ?\d{3,8}(?:[ -]\d{1,5})*|0\d{2,4}(?: ?/ ?|[ -])\d{3,8}(?:[ -]\d{1,5})*"
             r"|[6-9]\d{2}(?:[ .-]\d{3}[ .-]\d{3}|(?:[ .-]\d{2}){3}))(?![\w-]|[.,]\d| \d)",
    "number": r"(?<![\d.-])\d{3}-\d{2}-\d{4}(?![\d-])|(?<![\w.-])(?:\d[ -]?){12,18}\d(?![\w-])|\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}\b",
    "name": rf"(?<!\w)(?={CAPITAL})(?:{'|'.join(KIND)})(?:-{WORD})?(?: {CAPITAL}\.)?(?: (?:von|van|de|del|der|den|la|le|di|da|dos|zu)){{0,3}} {FULL}"
            rf"|(?<!\w)(?:(?:{TITLES})\.? (?:(?:{TITLES})\.? )*({FULL})|(?:{GREETINGS}) (?!(?:{NOBODY})\b)({FULL})(?=\s*[,!:\n])"
            rf"|(?:{CLOSINGS})(?:,\s*|\s*\n\s*)({FULL})|(?:{INTRODUCTIONS}) ({FULL}))",
}
# Names are tried only where a word starts with a capital or may be an introduction or the end of a letter.
NAME_START = re.compile(rf"[{CAPITAL[1:-1]}rsbmijмμ](?<!\w\w)(?:(?<={CAPITAL})|(?=egards|incerely|est wishes|y name|ch hei|ein N|e m['’]|e llamo"
                        r"|i nombre|еня|ε λένε))")
COMPILED = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
# What a text must hold before a slow pattern is tried.
HINTS = {"email": re.compile("@"), "secret": re.compile("AKIA|[:=]"), "name": re.compile(""), "ip": re.compile(r"\d\.\d|:[0-9a-fA-F]*:")}
DIGIT = re.compile(r"\d")
# Up to so many documents with colliding values are sent to all executors.
SMALL = 10_000


def _matches(kind: str, pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    if kind != "name":
        yield from pattern.finditer(text)
        return
    at = 0
    for start in NAME_START.finditer(text):
        if start.start() >= at and (found := pattern.match(text, start.start())):
            if found.lastindex or PLACES.isdisjoint(found[0].split(" ")[1:]):
                yield found
            at = found.end()


def entities(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each piece of personal data, from left to right and without overlaps."""
    spans = []
    for order, (kind, pattern) in enumerate(COMPILED.items()):
        if HINTS.get(kind, DIGIT).search(text):
            # A group holds the value where the pattern also takes what stands before it.
            spans += [(m.start(m.lastindex or 0), order, m.end(m.lastindex or 0), kind) for m in _matches(kind, pattern, text)]
    at = 0
    for start, _, end, kind in sorted(spans):
        if start >= at:
            yield start, end, kind
            at = end


class Stream:
    """Endless numbers made from a key and a value."""

    def __init__(self, key: bytes, *parts: object):
        self.key, self.seed, self.turn, self.pool = key, "\0".join(map(str, parts)).encode("utf-8", "replace"), 0, b""

    def below(self, n: int) -> int:
        if len(self.pool) < 4:
            self.pool = hmac.digest(self.key, self.seed + self.turn.to_bytes(4, "big"), "sha256")
            self.turn += 1
        number, self.pool = int.from_bytes(self.pool[:4], "big"), self.pool[4:]
        return number % n


@lru_cache(4096)
def _like(c: str) -> str:
    """The other characters of the same kind, such as small letters, around a character of any script."""
    kind, start = unicodedata.category(c), ord(c) & ~63
    return "".join(d for d in map(chr, range(start, start + 64)) if d != c and unicodedata.category(d) == kind)


def _same_form(value: str, draw: Callable[[int], int], keep: int = 0) -> str:
    """Another letter or digit in the place of each of the value's, the first ``keep`` characters unchanged."""
    letters = 6 if re.fullmatch("[0-9a-fA-F]{12,}", value) else 26

    def other(c: str) -> str:
        if c.isdecimal():
            return str((int(c) + 1 + draw(9)) % 10)
        if c.isascii() and c.isalpha():
            first = 65 if c.isupper() else 97
            return chr(first + (ord(c) - first + 1 + draw(letters - 1)) % letters)
        if unicodedata.category(c)[0] not in "LMN":
            return c
        return _like(c)[draw(len(_like(c)))] if _like(c) else chr(97 + draw(26))

    return value[:keep] + "".join(map(other, value[keep:]))


def _luhn(value: str) -> str:
    """The last digit changed so that a card number's check sum holds."""
    digits = [int(c) for c in value if c.isdigit()][:-1]
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
    return value[:-1] + str(-total % 10)


def surrogate(value: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """A replacement of the same kind and form, which keeps nothing of the value but its form; another one for each attempt."""
    draw = Stream(key, kind, value, attempt).below
    # When a form has few values, later attempts may be longer.
    longer = max(0, attempt - 4)
    new = _drawn(value, kind, draw, longer)
    # Small words such as "von" and initials may stay.
    names = {word.lower() for word in value.split() if kind == "name" and len(word) > 2 and not word.islower()}
    while not names.isdisjoint(new.lower().split()):
        new = _drawn(value, kind, draw, longer)
    return new


def _drawn(value: str, kind: str, draw: Callable[[int], int], longer: int) -> str:
    if kind == "name":
        first, *family = value.split(" ")
        script = "cyrillic" if "а" <= first[-1].lower() <= "ё" else "greek" if "ά" <= first[-1].lower() <= "ώ" else "latin"
        group = KIND.get(first.split("-")[0]) or f"{script} {('female', 'male')[draw(2)]}"
        start, middle, end = FAMILY[group.split()[0]]

        def other(word: str) -> str:
            if word.islower():
                return word
            if word.endswith("."):
                return start[draw(len(start))][0] + "."
            return start[draw(len(start))] + "".join(middle[draw(len(middle))] for _ in range(1 + longer)) + end[draw(len(end))]

        # A single word that is no known first name is a family name; few first names exist, so later attempts are built too.
        given = family or (first in KIND and not longer)
        return " ".join([NAMES[group][draw(len(NAMES[group]))] if given else other(first), *map(other, family)])
    if kind == "email":
        local, _, domain = value.partition("@")
        return f"{_same_form(local + "a" * longer, draw)}@{_same_form(domain.rpartition('.')[0], draw)}.{domain.rpartition('.')[2]}"
    if kind == "ip" and ":" in value:
        # An IPv4 address at the end stays one.
        return re.sub(r"\d+(?:\.\d+)+|[0-9a-fA-F]+", lambda m: ".".join(str(1 + draw(254)) for _ in range(4)) if "." in m[0]
                      else f"{1 + draw(65535):x}", value)
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "phone":
        lead = re.match(r"\+\d{1,3}(?=\D)|\(?0|[6-9](?=\d\d[ .-])|", value)
        return _same_form(value + "0" * longer, draw, lead.end())
    if kind == "number" and value.replace(" ", "").replace("-", "").isdigit() and len(value) > 11:
        return _luhn(_same_form(value, draw, 1))
    # The country of an account number and the mark of a cloud key are part of the form.
    keep = 4 if value.startswith("AKIA") else 2 if kind == "number" and value[:2].isalpha() else 0
    return _same_form(value + "0" * longer, draw, keep)


def _parts(value: str, new: str) -> dict[str, str]:
    """What each part of a name becomes, also in capitals."""
    pairs = [(a, b) for a, b in zip(value.split(" "), new.split(" ")) if not a.islower() and not a.endswith(".")]
    return {a.upper(): b.upper() for a, b in pairs} | dict(pairs)


def replace_entities(text: str, made: Callable[[str, str], str]) -> tuple[str, int]:
    """The text with ``made(value, kind)`` for each piece of personal data, and how many were replaced.

    Where a part of a full name stands alone, it becomes the same part of the surrogate:
    that of the last person so named before, or else of the first one after.
    """
    found = [(start, end, kind, made(text[start:end], kind)) for start, end, kind in entities(text)]
    parts = {}
    for start, end, kind, new in reversed(found):
        if kind == "name" and " " in text[start:end]:
            parts |= _parts(text[start:end], new)
    for start, end, kind, new in found:
        if kind == "name" and " " not in text[start:end]:
            parts = _parts(text[start:end], new) | parts
    alone = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(parts, key=len, reverse=True))) + r")(?!\w)") if parts else None
    pieces, at, n = [], 0, len(found)
    for start, end, kind, new in [*found, (len(text), len(text), "", "")]:
        between = text[at:start]
        if alone:
            between, more = alone.subn(lambda m: parts[m[0]], between)
            n += more
        if kind == "name":
            if " " in text[start:end]:
                parts |= _parts(text[start:end], new)
            else:
                new = parts[text[start:end]]
        pieces += [between, new]
        at = end
    return "".join(pieces), n


def find_entities(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, kind and value of all personal data."""
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([[{"kind": k, "value": text[a:b]} for a, b, k in entities(text or "")] for text in series])

    found = F.pandas_udf(find, "array<struct<kind: string, value: string>>")(F.col(text))
    return docs.select(id, F.inline(found))


def collisions(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) for the values whose first surrogate is taken.

    Of the values that share a surrogate the smallest keeps it; a surrogate that is
    itself a value of the corpus is never used.  The others try again, until all of
    them, with those settled before, are distinct.
    """
    @F.pandas_udf("string")
    def made(value: pd.Series, kind: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(v, k, key, int(a)) for v, k, a in zip(value, kind, attempt)])

    def attempt(rows: DataFrame, n: int) -> DataFrame:
        return rows.select("kind", "value", F.lit(n).alias("attempt")).withColumn("made", made("value", "kind", "attempt"))

    taken = values.select("kind", F.col("value").alias("made"))
    open_, n, again = values, 0, None
    while True:
        tried = attempt(open_, n).checkpoint()
        winners = tried.join(taken, ["kind", "made"], "left_anti").groupBy("kind", "made").agg(F.min("value").alias("value"))
        settled = tried.join(winners, ["kind", "made", "value"], "left_semi")
        if n:
            again = settled if again is None else again.unionByName(settled)
        open_ = tried.join(winners, ["kind", "made", "value"], "left_anti").select("kind", "value").checkpoint()
        if open_.isEmpty():
            break
        taken = taken.unionByName(settled.select("kind", "made"))
        n += 1
    return values.limit(0).withColumn("attempt", F.lit(0)) if again is None else again.select("kind", "value", "attempt")


def replace_personal_data(docs: DataFrame, key: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text`` with surrogates for personal data, and replaced, how many there are, for every row.

    Whoever has ``key`` can make the same surrogates again; nobody can turn them back.
    A null text stays null, and texts without personal data stay as they are.  Repeated
    rows stay, and other columns play no part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = find_entities(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "id").checkpoint()
    again = collisions(found.select("kind", "value").distinct(), key)
    special = found.join(again, ["kind", "value"]).groupBy("id").agg(
        F.collect_set(F.struct("kind", "value", "attempt")).alias("special")).withColumnRenamed("id", "of").checkpoint()
    # Few values collide, so that the texts can mostly stay where they are.
    if special.limit(SMALL + 1).count() <= SMALL:
        special = F.broadcast(special)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = rows.join(special, F.col("id").eqNullSafe(F.col("of")), "left")

    def rewrite(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, retried in batches:
            out = []
            for text, special in zip(texts, retried):
                turns = {} if special is None else {(s["kind"], s["value"]): s["attempt"] for s in special}
                new, n = replace_entities(text or "", lambda v, k: surrogate(v, k, key, turns.get((k, v), 0)))
                out.append((text if text is None else new, n))
            yield pd.DataFrame(out, columns=["text", "replaced"])

    new = F.pandas_udf(rewrite, "text string, replaced long")("text", "special")
    return rows.select("id", new.alias("new")).select(F.col("id").alias(id), F.col("new.text").alias(text), "new.replaced")
