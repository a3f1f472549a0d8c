"""Small documents, made up for the tests, with the cases that operators must bear."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Ordinary prose, copies that differ in white space, repeats, empty and null texts, and one long text."""
    r = random.Random(seed)
    vocabulary = ["stone", "river", "été", "Über", "a", "the", "of", "x#y", "café", "line", "12", "quick", "ñu", "日本語", "end."]
    prose = lambda k: " ".join(r.choice(vocabulary) for _ in range(k))
    texts = [prose(r.randrange(1, 160)) for _ in range(n)]
    texts += [None, "", " ", "\n\n", "  two  spaces ", "tab\there\r\nline\x0b\x0cend", "same line\nsame line\n\nsame line",
              "go go go go go go", "|a|b|c|", "one", "▁marker▁s", "emoji 🙂🙂 \x00 null", prose(30000)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1] + " ", texts[1]]
    return [(i, t, "en", r.choice(["web", "books", "Ünï", None, "web", "web"]), len(t or "")) for i, t in enumerate(texts)]
