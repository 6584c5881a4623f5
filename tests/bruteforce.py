"""The matching rules stated as tiers of points, for checking the Spark plans over every route."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

SPACES = set("\t\n\x0b\x0c\r \u00a0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff") | {chr(c) for c in range(0x2000, 0x200B)}
KEPT = set("abcdefghijklmnopqrstuvwxyz0123456789") | SPACES


def normalize(text: str) -> str:
    """Lower-case letters, digits and inner white space of a typed text."""
    return "".join(filter(KEPT.__contains__, text.lower())).strip("".join(SPACES))


def score(typed: str, place: str) -> float:
    """Points of the first tier that applies: equal, one inside the other, else up to 60 by shared words."""
    shared = Fraction(sum(len(w) >= 3 and place.count(w) > 0 for w in typed.split(" ")), typed.count(" ") + 1)
    tiers = {100: {typed} == {place}, 80: place.count(typed) + typed.count(place) > 0}
    return float(next((points for points, applies in tiers.items() if applies), 60 * shared))


def best_route(from_text, to_text, routes):
    """(id, reversed, score) of the most points; the earlier route, then the forward direction, wins a tie."""
    ends = [normalize(from_text), normalize(to_text)]
    ranked = [(sum(map(score, ends, map(normalize, places[::-1] if back else places))) / 2, -order, not back, route)
              for (order, (route, *places)), back in product(enumerate(routes), (False, True))]
    points, _, forward, route = max(ranked, default=(0.0, 0, True, None))
    return (route, not forward, points) if points else (None, False, 0.0)
