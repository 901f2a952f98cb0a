"""Personal data and benchmark questions in scripts and languages other than English.  All texts are made up for the tests."""

import os

import pytest

from studylens.llm import decontamination, surrogates, token_files


def replaced(text):
    return surrogates.replace_entities(text, lambda v, k: surrogates.surrogate(v, k, b"k"))[0]


@pytest.mark.parametrize("before, value", [
    ("password: ", "пароль-дом"), ("", "иван@почта.рф"), ("Passwort: ", "Größe-süß"), ("password=", "密码正确"), ("token: ", "κωδικός9"),
    ("", "josé.núñez@correo.es"), ("password: ", "كلمةسر"), ("api key: ", "पासवर्ड12")])
def test_nothing_of_a_value_stays(before, value):
    new = replaced(f"So {before}{value} it is.")
    assert new.startswith(f"So {before}") and new.endswith(" it is.")
    made = new.removeprefix(f"So {before}").removesuffix(" it is.")
    local, made = value.partition("@")[0], made.partition("@")[0]
    assert len(made) == len(local) and not any(a == b for a, b in zip(local, made) if a.isalnum())


@pytest.mark.parametrize("text", ["We met at Victoria Station.", "The Jordan River is long.", "They moved to Austin Texas.",
                                  "Each token: the unit of a text.", "password: a word that opens doors"])
def test_places_and_prose_stay(text):
    assert replaced(text) == text


def test_a_name_never_stands_for_itself():
    for name in ("Anna Berg", "Иван Белов", "Tom", "Maria Lopez"):
        for attempt in range(300):
            assert not set(name.split()) & set(surrogates.surrogate(name, "name", b"k%d" % attempt).split())


def test_german_nouns_are_no_names(spark):
    item = "Warum braucht eine Pflanze das Licht der Sonne, und wie viel Wasser nimmt sie an einem Tag im Sommer auf?"
    other = "Warum braucht eine Bank das Geld der Kunden, und wie viel Zins nimmt sie an einem Tag im Winter auf?"
    task = "Anna kauft im Laden 3 Äpfel und 5 Birnen für den Kuchen. Wie viele Früchte hat Anna danach in der Tasche?"
    changed = "Sabine kauft im Laden 4 Äpfel und 9 Birnen für den Kuchen. Wie viele Früchte hat Sabine danach in der Tasche?"
    docs = spark.createDataFrame([(1, item), (2, other), (3, f"Guten Tag. {changed} Viel Erfolg."), (4, task.lower())], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (20, task)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 10): 0, (3, 20): 3, (4, 20): 0}


def test_long_words_are_not_kept():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = ["字" * 2000 + str(i) for i in range(20)] + ["x" * 500, "short words"]
    assert all(encoder.encode(text) for text in texts)
    assert set(encoder.words) == {"short", "words"}
