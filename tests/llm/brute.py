"""Plain versions of the corpus rules, and small documents to compare them on. All texts are made up for the tests."""

import random
import re

PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id bigint, text string, lang string, n bigint, key string, size int"


def words(text, pattern=PLAIN):
    return pattern.findall((text or "").translate(LOWER))


def corpus(seed=1, n=60):
    """Random prose with copies, edited copies, shared lines and odd rows; extra columns clash with names used inside."""
    rnd = random.Random(seed)
    names = [a + b for a in ("ba", "Ko", "lé", "mi", "ru", "sto") for b in ("na", "RI", "to", "ß", "ven", "d")]
    line = lambda: " ".join(rnd.choice(names) for _ in range(rnd.randint(4, 14))) + rnd.choice(".!?")
    texts = ["\n".join(line() for _ in range(rnd.randint(2, 6))) for _ in range(n)]
    for i in range(0, n, 5):
        edited = texts[i].split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [texts[i], " ".join(edited), texts[i + 1].split("\n")[0] + "\n" + line()]
    texts += [None, None, "", "", " \t\n ", "one", "one", "one two", "?!", "x " * 3000, "a  b\n\n c ", "<|endoftext|> 　 İ. é"]
    return [(i, text, None, 1, "k", 2) for i, text in enumerate(texts)]
