"""Sample networks shared by the graph algorithm tests."""

import itertools
import random

_RNG = random.Random(5)
_CLIQUES = [[f"{name}{n}" for n in range(20)] for name in "ab"]

DENSE_LINKS = {
    link for clique in _CLIQUES for link in itertools.permutations(clique, 2)
}
LINKS_WITH_HUBS = {
    *[(f"n{_RNG.randrange(130)}", f"n{_RNG.randrange(130)}") for _ in range(150)],
    *[(f"n{n}", "classic") for n in range(125)],
    *[("survey", f"n{n}") for n in range(5, 130)],
    *[("survey", "classic"), ("classic", "x"), ("x", "classic"), ("n7", "survey")],
}
