"""Made-up documents in two invented languages, good ones and junk."""

import random

WORDS = {"aa": ["the", "thing", "of", "hand", "with", "shore", "then", "and", "wheel", "north"],
         "bb": ["der", "zug", "und", "über", "schnee", "nicht", "jetzt", "kälte", "zwölf", "straße"]}


def prose(seed, lang="aa", n=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", *WORDS[lang]]) for _ in range(n)).capitalize() + "."


def junk(seed, lang="aa", n=80):
    return " ".join(w + "$$" for w in prose(seed, lang, n).split())
