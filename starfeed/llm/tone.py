"""Dense features of a text that tell how insulting it is."""

from __future__ import annotations

import numpy as np

#: Common insults, one word each.
INSULTS = """
    idiot idiots moron morons stupid dumb dumbass fool loser losers scum trash garbage pathetic worthless disgusting
    clown coward creep freak imbecile jerk liar lunatic parasite pig rat retard scumbag slut sucker swine ugly vermin
    whore bastard bitch asshole shit fuck fucking crap cunt dickhead
    dummkopf arschloch abschaum schlampe trottel vollidiot wichser hurensohn
    connard connasse salaud salope abruti ordure pute
    imbécil estúpido estúpida idiota basura puta cabrón gilipollas
""".split()
#: Words that address the reader.
SECOND_PERSON = "you your yours youre u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros".split()

_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_LEET = bytes.maketrans(b"013457@$", b"oieastas")
_CAPITALS, _PUNCTUATION = slice(65, 91), list(_MARKS)
NEAR_WORDS = 6


def by_length(stems: list[str]) -> dict[int, frozenset[bytes]]:
    """Word beginnings, grouped by their number of bytes."""
    plain = {s.encode() for s in stems}
    return {n: frozenset(s for s in plain if len(s) == n) for n in {len(s) for s in plain}}


def text_features(text: str | None, insults: frozenset[bytes], stems: dict[int, frozenset[bytes]],
                  readers: frozenset[bytes]) -> list[float]:
    """Dense features; all are 0 for a null text or one without words."""
    raw = (text or "").encode()
    lower = (text or "").lower().encode()
    words = lower.translate(None, _MARKS).split()
    if not words:
        return [0.0] * 10
    hits = [i for i, w in enumerate(words) if w in insults]
    near = sum(not readers.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    plain = lower.translate(_LEET).translate(None, _MARKS).split()
    disguised = max(0, sum(w in insults for w in plain) - len(hits))
    known = sum(w[:size] in own for size, own in stems.items() for w in words)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    n = len(words)
    return [len(hits) / n, float(np.log1p(len(hits))), known / n, float(np.log1p(known)), near / n, disguised / n,
            counts[_CAPITALS].sum() / len(raw), counts[_PUNCTUATION].sum() / len(raw), counts[33] / len(raw),
            float(np.log1p(n))]
